-- uses: resolved_by_fit_date, saved_locks
-- A grid per fit date, and one more for the last close in which saves count as lost.
WITH labelled AS (
    SELECT *, false AS without_saves, false AS is_save FROM resolved_by_fit_date
    UNION ALL BY NAME
    SELECT * REPLACE (funded_ind - is_save::INT AS funded_ind), true AS without_saves FROM saved_locks
), rates AS (
    SELECT as_of_date, without_saves, last_open_status AS status, channel, purpose, product, rate_itm_bucket,
        grouping(last_open_status, channel, purpose, product, rate_itm_bucket) AS unused,
        count(*) AS n_locks, count(*) FILTER (is_save) AS n_saves,
        sum(original_upb * funded_ind) / nullif(sum(original_upb), 0) AS rate
    FROM labelled
    WHERE is_recent
    GROUP BY as_of_date, without_saves, ROLLUP (last_open_status, channel, purpose, product, rate_itm_bucket)
)
SELECT if(c.unused = 0, 'leaf', 'no_itm') AS level_name, c.* EXCLUDE (unused, rate), c.rate AS pt_raw,
    if(c.unused = 0, coalesce(p1.rate, p2.rate, p3.rate, p4.rate), c.rate) AS pt_parent,
    CASE WHEN c.unused = 1 THEN c.rate WHEN pt_parent IS NOT NULL THEN list_median(
        [0.05, coalesce((c.n_locks * c.rate + 40 * pt_parent) / (c.n_locks + 40), pt_parent), 0.99]
    ) END AS pt_forecast
FROM rates c
LEFT JOIN (FROM rates WHERE unused = 1) p1 USING (as_of_date, without_saves, status, channel, purpose, product)
LEFT JOIN (FROM rates WHERE unused = 7) p2 USING (as_of_date, without_saves, status, channel)
LEFT JOIN (FROM rates WHERE unused = 15) p3 USING (as_of_date, without_saves, status)
LEFT JOIN (FROM rates WHERE unused = 31) p4 USING (as_of_date, without_saves)
WHERE c.unused <= 1
