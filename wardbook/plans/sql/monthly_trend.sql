SELECT * FROM monthly_totals WHERE admit_year = 2022 ORDER BY admit_month_key
