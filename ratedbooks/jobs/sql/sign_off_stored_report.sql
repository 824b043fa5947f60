WITH checked AS (
    SELECT entityid, financialid, count(*) AS report_rows,
        count(*) FILTER (NOT EXISTS (
            SELECT 1 FROM entity_mirror AS m
            WHERE m.entityid || '|' || m.versionid_ = d.entityid2 AND m.gc18 IS NOT DISTINCT FROM d.afm
        )) AS unconfirmed_tax_rows
    FROM report_detail AS d
    GROUP BY ALL
)
SELECT *, missing_years + bad_ratio_rows + unconfirmed_tax_rows = 0 AS passed
FROM (
    SELECT entityid, financialid, report_rows,
        (SELECT count(*) FROM missing_fiscal_years AS y
            WHERE y.entityid = c.entityid AND y.financialid = c.financialid) AS missing_years,
        (SELECT count(*) FROM recheck_net_debt_ratio AS r
            WHERE split_part(r.entityid2, '|', 1) = c.entityid AND r.financialid = c.financialid)
            AS bad_ratio_rows,
        unconfirmed_tax_rows,
        (SELECT count(DISTINCT review_id) FROM lookup_report_rows AS l
            WHERE l.entityid = c.entityid AND l.financialid = c.financialid) AS answered_requests
    FROM checked AS c
)
