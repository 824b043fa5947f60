SELECT *
FROM rating_scenario
WHERE approveddate >= TIMESTAMP '2021-01-06' AND approveddate < TIMESTAMP '2022-08-06'
