SELECT statementyear, measure, count(*) AS statements, count(*) - count(value) AS missing,
    count(*) FILTER (abs(value) < 0.005) AS zeros, count(*) FILTER (value <= -0.005) AS negatives,
    min(value) AS lowest, max(value) AS highest
FROM reported_measures
GROUP BY ALL
