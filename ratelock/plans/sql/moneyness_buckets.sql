-- A bucket holds the moves above `low` and up to `high`. An unknown move is looked up as 1.
SELECT * FROM (VALUES
    ('itm_deep', -9999999, -0.75), ('itm', -0.75, -0.25), ('atm', -0.25, 0.25),
    ('otm', 0.25, 0.75), ('otm_deep', 0.75, 9999999)
) AS buckets(rate_itm_bucket, low, high)
