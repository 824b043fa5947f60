WITH RECURSIVE links AS (
    SELECT borrower, 'tax ' || nullif(translate(trim(gc18, ' '),
        'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS link
    FROM typed_customers WHERE borrower IS NOT NULL
    UNION
    SELECT borrower, 'set ' || set_number FROM typed_statements WHERE borrower IS NOT NULL
), reachable(entityid, other) AS (
    SELECT borrower, borrower FROM links
    UNION
    SELECT r.entityid, b.borrower
    FROM reachable AS r JOIN links AS a ON a.borrower = r.other JOIN links AS b USING (link)
)
SELECT entityid, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY entityid
