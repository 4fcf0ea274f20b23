-- uses: daily_position
SELECT * EXCLUDE (econ_usd, tba_short_upb) RENAME (locked_upb_gross AS locked_upb, locked_ptwlv AS ptwlv)
FROM daily_position
WHERE as_of_date = DATE '2026-06-30'
