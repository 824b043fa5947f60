-- Each borrower's latest qualifying rating at each run date.
SELECT *
FROM decoded_ratings JOIN run_dates ON CAST(approveddate AS DATE) <= run_date
WHERE qualifies
QUALIFY row_number() OVER (PARTITION BY run_date, entityid ORDER BY approveddate DESC,
    sourcepopulateddate_ DESC NULLS LAST, financialcontext DESC, updateddate_ DESC NULLS LAST) = 1
