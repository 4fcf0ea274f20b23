-- uses: pt_resolved_locks
SELECT * FROM (
    SELECT
        MAP {0: 'leaf', 1: 'no_itm', 7: 'status_channel', 15: 'status', 31: 'book'}
            [grouping(last_open_status, channel, purpose, product, rate_itm_bucket)::INT] AS level_name,
        last_open_status AS status, channel, purpose, product, rate_itm_bucket, count(*) AS n_locks,
        coalesce(sum(original_upb), 0) AS locked_upb, coalesce(sum(original_upb * funded_ind), 0) AS funded_upb,
        avg(funded_ind) AS pt_count, funded_upb / nullif(locked_upb, 0) AS pt_vol
    FROM pt_resolved_locks
    GROUP BY ROLLUP (last_open_status, channel, purpose, product, rate_itm_bucket)
)
WHERE level_name IS NOT NULL AND n_locks > 0
