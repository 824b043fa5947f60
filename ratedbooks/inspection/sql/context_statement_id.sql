SELECT entityid, approveddate, unnest(statementids) AS statementid FROM decoded_ratings
