SELECT *, CAST(derived_value - stored_value AS DECIMAL(38, 2)) AS difference
FROM (
    SELECT s.pkid_, unnest(['longtermdebt', 'dividendspayable', 'interestcoverage']) AS measure,
        s.entityid, s.statementyear,
        CAST(unnest([coalesce(s.longtermdebt, 0), coalesce(s.dividendspayable, 0),
            coalesce(s.interestcoverage, 0)]) AS DECIMAL(19, 2)) AS stored_value,
        unnest([d.longtermbankingdebt, d.balancedividendspayable, d.interestcoverage])
            AS derived_value
    FROM reported_versions AS s JOIN detail_records AS d ON d.pkid_ IS NOT DISTINCT FROM s.pkid_
)
WHERE stored_value IS DISTINCT FROM derived_value
