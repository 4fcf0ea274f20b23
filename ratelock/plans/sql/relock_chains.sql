-- uses: first_deliveries
WITH RECURSIVE parents AS (
    SELECT lock_id, first(prior_lock_id ORDER BY event_ts, event_id) AS parent
    FROM first_deliveries
    WHERE prior_lock_id IS NOT NULL
    GROUP BY ALL
), walk AS (
    SELECT DISTINCT lock_id, [lock_id] AS path FROM first_deliveries
    UNION ALL
    SELECT w.lock_id, list_append(w.path, p.parent)
    FROM walk w JOIN parents p ON p.lock_id = w.path[-1]
    WHERE NOT list_contains(w.path, p.parent)
), roots AS (
    SELECT lock_id, path[-1] AS chain_id, (len(path) - 1)::INT AS relock_depth
    FROM walk
    WHERE path[-1] NOT IN (SELECT lock_id FROM parents)
)
SELECT e.event_id, e.lock_id, r.chain_id, r.relock_depth, r.chain_id IS NULL AS in_loop,
    l.lock_ts AS original_lock_ts, l.original_upb
FROM first_deliveries e
LEFT JOIN roots r ON r.lock_id = e.lock_id
LEFT JOIN rate_locks l ON l.lock_id = r.chain_id
