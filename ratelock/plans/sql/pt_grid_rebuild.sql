-- uses: fitted_grids
SELECT * EXCLUDE (without_saves, n_saves) FROM fitted_grids WHERE as_of_date = DATE '2026-06-30' AND NOT without_saves
