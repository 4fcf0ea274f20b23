-- uses: saved_locks
SELECT date_trunc('month', lock_date)::DATE AS lock_month, channel, count(*) AS n_resolved,
    count(*) FILTER (funded_ind = 1) AS n_funded, count(*) FILTER (is_save) AS n_saves,
    avg(funded_ind) AS l2f, avg(funded_ind - is_save::INT) AS l2f_ex_save,
    sum(original_upb * funded_ind) / nullif(sum(original_upb), 0) AS l2f_vol,
    sum(original_upb * (funded_ind - is_save::INT)) / nullif(sum(original_upb), 0) AS l2f_vol_ex_save
FROM saved_locks
GROUP BY ALL
