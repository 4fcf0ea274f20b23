-- uses: pt_resolved_locks
SELECT channel, DATE '2026-06-30' AS as_of_date, count(*) AS n_locks, coalesce(sum(original_upb), 0) AS locked_upb,
    avg(y) AS pt_uncond, avg(x) AS avg_price_move,
    if(avg(x * x) - avg(x) ** 2 < 1e-8, 0, (avg(x * y) - avg(x) * avg(y)) / (avg(x * x) - avg(x) ** 2))
        AS pt_beta_per_point
FROM (SELECT *, price_move_pts::DOUBLE AS x, funded_ind AS y FROM pt_resolved_locks)
GROUP BY channel
