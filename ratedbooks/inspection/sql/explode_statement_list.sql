SELECT entityid, approveddate, unnest(string_split(statement_list, ';')) AS item
FROM decoded_ratings
