SELECT fiscal_year,
    CAST(row_number() OVER (PARTITION BY fiscal_year ORDER BY totalbankingdebt DESC, entityid)
        AS INTEGER) AS debt_rank,
    entityid, totalbankingdebt, ebitda,
    totalbankingdebt / sum(totalbankingdebt) OVER (PARTITION BY fiscal_year) AS debt_share
FROM borrower_years
WHERE totalbankingdebt > 0
QUALIFY debt_rank <= 20
