-- Plain-number billed_amount in [0, 100000] and units in [1, 30]; null is false.
SELECT claim_id, billed_amount, units,
  coalesce(regexp_full_match(billed_amount, '-?[0-9]+(\.[0-9]+)?')
           AND try_cast(billed_amount AS DOUBLE) BETWEEN 0 AND 100000, false) AS billed_amount_RANGE,
  coalesce(units BETWEEN 1 AND 30, false) AS units_RANGE
FROM claim
