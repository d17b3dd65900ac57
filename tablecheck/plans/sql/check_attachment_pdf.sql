-- One verdict: is every blob a PDF?
SELECT 'file_blob' AS column_name, bad = 0 AS passed, bad AS matched_rows,
       CASE WHEN bad > 0 THEN 'Invalid format: not a PDF' END AS reason
FROM (SELECT count(*) FILTER (WHERE (CASE WHEN file_blob IS NULL OR octet_length(file_blob) < 4 THEN 'unknown'
       WHEN starts_with(hex(file_blob), '25504446') THEN 'pdf'
       WHEN starts_with(hex(file_blob), 'FFD8FF') THEN 'jpeg'
       WHEN starts_with(hex(file_blob), '89504E47') THEN 'png'
       WHEN starts_with(hex(file_blob), '504B0304') THEN 'zip'
       ELSE 'unknown' END) <> 'pdf') AS bad FROM attachment)
