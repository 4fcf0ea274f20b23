-- uses: lots_by_print
SELECT * EXCLUDE (print_ts) FROM lots_by_print WHERE print_ts = TIMESTAMPTZ '2026-07-01 21:00:00Z'
