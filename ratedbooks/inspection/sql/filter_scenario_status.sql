SELECT *
FROM rating_scenario
WHERE NOT isdeleted_ AND islatestapprovedscenario AND isprimary AND modelid = 'FA_FIN'
