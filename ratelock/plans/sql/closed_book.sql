-- uses: valued_book_by_day
SELECT * FROM valued_book_by_day WHERE as_of_date <= DATE '2026-06-30'
