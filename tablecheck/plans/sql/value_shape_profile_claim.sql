-- Rows per coded claim column and character shape (digits 9, upper A, lower a).
SELECT column_name,
       translate(v, '0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz',
                 '9999999999AAAAAAAAAAAAAAAAAAAAAAAAAAaaaaaaaaaaaaaaaaaaaaaaaaaa') AS shape,
       count(*) AS rows
FROM (SELECT claim_no, member_id, provider_code, admit_time, billed_amount,
                                    diagnosis_code, zip_code, service_date FROM claim) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
GROUP BY ALL
