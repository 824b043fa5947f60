-- The scheduler's run dates and those that queries default to.
SELECT ref_date AS run_date FROM run_calendar WHERE ref_date IS NOT NULL
UNION SELECT unnest([DATE '2022-03-31', DATE '2022-06-30', DATE '2022-08-05'])
