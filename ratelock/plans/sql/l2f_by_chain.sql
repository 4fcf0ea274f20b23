-- uses: relock_chains, lock_asof, resolved_by_fit_date
WITH chains AS (
    SELECT date_trunc('month', min(l.lock_ts)::DATE)::DATE AS lock_month,
        first(l.channel ORDER BY l.lock_ts, lock_id) AS channel,
        count(*) AS n_locks, count(funded_ind) AS n_resolved, coalesce(sum(funded_ind), 0) AS n_funded
    FROM lock_asof
    JOIN rate_locks l USING (lock_id)
    LEFT JOIN resolved_by_fit_date USING (lock_id, as_of_date)
    LEFT JOIN (SELECT DISTINCT lock_id, chain_id FROM relock_chains) USING (lock_id)
    GROUP BY coalesce(chain_id, lock_id)
)
SELECT lock_month, channel, count(*) AS n_chains, count(*) FILTER (n_locks > 1) AS n_relocked,
    count(*) FILTER (n_funded > 0) AS n_funded_chains,
    count(*) FILTER (n_locks > 1 AND n_funded > 0) AS n_relocked_funded,
    sum(n_funded) / sum(n_resolved) AS l2f_by_lock, n_funded_chains / n_chains AS l2f_by_chain
FROM chains
WHERE n_funded > 0 OR n_resolved = n_locks
GROUP BY lock_month, channel
