-- uses: print_times, locks_by_print, lots_by_print, closed_lots
WITH comparisons AS (
    SELECT print_ts, unnest(['last_print', 'sod']) AS basis, unnest([previous_ts, sod_ts]) AS from_ts
    FROM print_times
    WHERE print_ts > sod_ts
), moves AS (
    SELECT c.*,
        coalesce(n.econ_usd, 0) - coalesce(o.econ_usd, 0) AS d_econ,
        if(state.status = 'sold', -o.econ_usd, 0) AS pnl_sale,
        if(o.lock_id IS NULL, n.econ_usd, 0) AS pnl_new_locks,
        if(NOT state.in_book AND state.status <> 'sold', -o.econ_usd, 0) AS pnl_fallout,
        round(o.current_upb * (1 - o.pt) * (o.price - o.buy) * if(n.is_funded > o.is_funded, 0.01, 0), 2)
            AS pnl_fund_pt_stepup,
        round(o.current_upb * o.pt * (n.price - o.price) * 0.01, 2) AS pnl_market,
        round(o.current_upb * (n.pt - o.pt) * (n.price - n.buy) * if(n.is_funded, 0, 0.01), 2) AS pnl_pt_revision,
        round(n.current_upb * n.pt * (o.buy - n.buy) * 0.01, 2) AS pnl_renego,
        round((n.current_upb - o.current_upb) * n.pt * (n.price - n.buy) * if(n.is_funded > o.is_funded, 0, 0.01), 2)
            AS pnl_upb_change
    FROM comparisons c
    LEFT JOIN locks_by_print state ON state.print_ts = c.print_ts
    LEFT JOIN locks_by_print n ON n.print_ts = c.print_ts AND n.lock_id = state.lock_id AND n.in_book
    LEFT JOIN locks_by_print o ON o.print_ts = c.from_ts AND o.lock_id = state.lock_id AND o.in_book
), summed AS (
    SELECT print_ts, basis, from_ts, coalesce(sum(COLUMNS('^(d_econ|pnl_)')), 0) FROM moves GROUP BY ALL
), hedged AS (
    SELECT *,
        (SELECT coalesce(sum(mtm_usd), 0) FROM lots_by_print l WHERE l.print_ts = s.print_ts)
        - (SELECT coalesce(sum(mtm_usd), 0) FROM lots_by_print l WHERE l.print_ts = s.from_ts)
        + (SELECT coalesce(sum(cash), 0) FROM closed_lots WHERE pairoff_ts > s.from_ts AND pairoff_ts <= s.print_ts)
        AS hedge_pnl
    FROM summed s
)
SELECT *, d_econ - list_sum([*COLUMNS('^pnl_')]) AS pnl_residual, d_econ + hedge_pnl AS net_pnl,
    abs(pnl_residual) * 10 > abs(d_econ) AS is_dirty
FROM hedged
