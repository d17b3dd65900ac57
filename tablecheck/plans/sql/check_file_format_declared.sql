-- Per declared format among pdf, jpeg, png and zip: blobs of another format.
SELECT expected_format, count(*) AS rows,
       count(*) FILTER (WHERE fmt <> expected_format) = 0 AS passed,
       count(*) FILTER (WHERE fmt <> expected_format) AS matched_rows,
       CASE WHEN count(*) FILTER (WHERE fmt <> expected_format) > 0
            THEN 'Invalid format: not a ' || upper(expected_format) END AS reason
FROM (SELECT lower(trim(declared_type, ' ')) AS expected_format, CASE WHEN file_blob IS NULL OR octet_length(file_blob) < 4 THEN 'unknown'
       WHEN starts_with(hex(file_blob), '25504446') THEN 'pdf'
       WHEN starts_with(hex(file_blob), 'FFD8FF') THEN 'jpeg'
       WHEN starts_with(hex(file_blob), '89504E47') THEN 'png'
       WHEN starts_with(hex(file_blob), '504B0304') THEN 'zip'
       ELSE 'unknown' END AS fmt FROM attachment)
WHERE expected_format IN ('pdf', 'jpeg', 'png', 'zip')
GROUP BY expected_format
