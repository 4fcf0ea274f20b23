-- uses: pnl_attribution_channel
SELECT as_of_date, sum(COLUMNS(* EXCLUDE (as_of_date, channel))) FROM pnl_attribution_channel GROUP BY ALL
