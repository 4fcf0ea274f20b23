-- uses: print_times, locks_by_print
WITH entries AS (
    SELECT print_ts, lock_id, hedge_coupon AS coupon_bucket, is_funded,
        current_upb, pt_weighted_upb, econ_usd, book_mtm_usd, book_dv01_usd
    FROM locks_by_print
    WHERE in_book AND isfinite(print_ts)
), previous AS (
    SELECT e.* REPLACE (t.print_ts AS print_ts) FROM entries e JOIN print_times t ON t.previous_ts = e.print_ts
)
SELECT *, 1 AS change_sign FROM (FROM entries EXCEPT FROM previous)
UNION ALL
SELECT *, -1 FROM (FROM previous EXCEPT FROM entries)
