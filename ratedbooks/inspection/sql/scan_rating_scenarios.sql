SELECT * FROM rating_scenario
