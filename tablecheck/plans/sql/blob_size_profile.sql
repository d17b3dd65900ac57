-- Size profile of blobs per detected format.
SELECT detected_format, count(*) AS files,
       count(*) FILTER (WHERE file_blob IS NULL) AS null_blobs,
       count(*) FILTER (WHERE octet_length(file_blob) = 0) AS empty_blobs,
       min(octet_length(file_blob))::INTEGER AS min_bytes,
       max(octet_length(file_blob))::INTEGER AS max_bytes
FROM (SELECT file_blob, CASE WHEN file_blob IS NULL OR octet_length(file_blob) < 4 THEN 'unknown'
       WHEN starts_with(hex(file_blob), '25504446') THEN 'pdf'
       WHEN starts_with(hex(file_blob), 'FFD8FF') THEN 'jpeg'
       WHEN starts_with(hex(file_blob), '89504E47') THEN 'png'
       WHEN starts_with(hex(file_blob), '504B0304') THEN 'zip'
       ELSE 'unknown' END AS detected_format FROM attachment)
GROUP BY detected_format
