-- uses: classified_tape
SELECT application_id, rate_itm_bucket, pt_forecast AS tape_pt, grid_pt, CASE
    WHEN grid_pt IS NULL THEN 'no_leaf' WHEN tape_pt IS NULL THEN 'no_tape_value'
    WHEN tape_pt = grid_pt THEN 'match' ELSE 'mismatch' END AS outcome
FROM classified_tape
WHERE book_class = 'open'
