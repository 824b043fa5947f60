SELECT DISTINCT * FROM keyed_lines WHERE sourcepopulateddate_ IS NOT NULL
