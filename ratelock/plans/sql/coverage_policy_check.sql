-- uses: daily_position
SELECT as_of_date, policy_as_of, tba_short_upb / nullif(locked_upb_gross + hfs_upb, 0) AS gross_coverage,
    pt_coverage, duration_coverage, net_dv01_pct,
    pt_coverage NOT BETWEEN low AND high AS coverage_breach, abs(net_dv01_pct) > dv01_limit AS dv01_breach
FROM daily_position
ASOF LEFT JOIN (VALUES (DATE '2025-04-01', 0.6, 1.3, 0.1), (DATE '2026-01-01', 0.7, 1.2, 0.05))
    AS policy(policy_as_of, low, high, dv01_limit) ON policy_as_of <= as_of_date
