-- uses: classified_tape
SELECT channel, count(*) AS n_applications, count(lock_id) AS n_locked,
    count(*) FILTER (book_class IN ('hfs', 'sold', 'out')) AS n_resolved,
    count(*) FILTER (book_class IN ('hfs', 'sold')) AS n_funded,
    coalesce(sum(upb) FILTER (lock_id IS NULL), 0) AS unlocked_upb,
    n_locked / n_applications AS lock_rate, n_funded / nullif(n_resolved, 0) AS l2f_count
FROM classified_tape
GROUP BY channel
