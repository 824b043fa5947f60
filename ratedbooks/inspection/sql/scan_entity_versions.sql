SELECT * FROM entity_version
