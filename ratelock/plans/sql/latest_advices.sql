SELECT DISTINCT ON (loan_id) * FROM loan_sales ORDER BY loan_id, advice_ts DESC, sale_id DESC
