-- uses: lock_risk_asof
SELECT pt_source, count(*) AS n_locks, coalesce(sum(current_upb), 0) AS upb,
    coalesce(sum(pt_weighted_upb), 0) AS ptwlv, avg(pt_forecast) AS avg_pt
FROM lock_risk_asof
GROUP BY ALL
