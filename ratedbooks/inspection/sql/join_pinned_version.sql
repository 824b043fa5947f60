SELECT *
FROM history_lines AS l SEMI JOIN asof_balance_version AS v ON v.financialid = l.financialid
    AND v.statementid = l.statementid AND v.max_versionid_ = l.versionid_
