SELECT l.*, factor * amount AS contribution
FROM history_lines AS l JOIN account_map USING (accountid)
WHERE metric = 'nettradereceivables'
