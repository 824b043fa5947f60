SELECT *
FROM rating_scenario
WHERE length(financialcontext) > 16 AND financialcontext <> '0:0#0;0#0:#0:0;0:0'
