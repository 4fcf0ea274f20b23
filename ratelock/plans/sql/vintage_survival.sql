-- uses: lock_asof, resolved_by_fit_date
WITH last_changes AS (
    SELECT lock_id, max(status_ts) AS status_ts FROM lock_status_hist WHERE status_ts::DATE <= '2026-06-30' GROUP BY ALL
), lifetimes AS (
    SELECT {lock_month: date_trunc('month', l.lock_ts::DATE)::DATE, channel: l.channel, product: l.product,
            purpose: l.purpose} AS vintage,
        r.funded_ind,
        CASE r.funded_ind WHEN 1 THEN r.resolve_ts
            WHEN 0 THEN coalesce(if(s.is_fallout, c.status_ts, NULL), l.expire_ts) END AS end_ts,
        greatest(least(end_ts::DATE, DATE '2026-06-30') - l.lock_ts::DATE, 0)::INT AS age_days
    FROM lock_asof s
    JOIN rate_locks l USING (lock_id)
    LEFT JOIN last_changes c USING (lock_id)
    LEFT JOIN resolved_by_fit_date r USING (lock_id, as_of_date)
), counts AS (
    SELECT vintage, age_days,
        (SELECT count(*) FROM lifetimes o WHERE o.vintage IS NOT DISTINCT FROM l.vintage AND o.age_days >= l.age_days)
            AS n_at_risk,
        count(*) FILTER (funded_ind = 1) AS n_funded, count(*) FILTER (funded_ind = 0) AS n_fallout,
        count(*) FILTER (funded_ind IS NULL) AS n_censored
    FROM lifetimes l
    GROUP BY vintage, age_days
), surviving AS (
    SELECT *, coalesce(product(1 - (n_funded + n_fallout) / n_at_risk) OVER younger, 1) AS open_before
    FROM counts
    WINDOW younger AS (PARTITION BY vintage ORDER BY age_days ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT vintage.*, * EXCLUDE (vintage, open_before),
    open_before * (n_at_risk - n_funded - n_fallout) / n_at_risk AS still_open,
    sum(open_before * n_funded / n_at_risk) OVER so_far AS cum_funded,
    sum(open_before * n_fallout / n_at_risk) OVER so_far AS cum_fallout
FROM surviving
WINDOW so_far AS (PARTITION BY vintage ORDER BY age_days)
