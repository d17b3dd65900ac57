-- Files per normalised declared type and detected format.
SELECT lower(trim(declared_type, ' ')) AS declared_type, CASE WHEN file_blob IS NULL OR octet_length(file_blob) < 4 THEN 'unknown'
       WHEN starts_with(hex(file_blob), '25504446') THEN 'pdf'
       WHEN starts_with(hex(file_blob), 'FFD8FF') THEN 'jpeg'
       WHEN starts_with(hex(file_blob), '89504E47') THEN 'png'
       WHEN starts_with(hex(file_blob), '504B0304') THEN 'zip'
       ELSE 'unknown' END AS detected_format, count(*) AS files
FROM attachment
GROUP BY ALL
