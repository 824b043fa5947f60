SELECT * FROM entity_version EXCEPT SELECT * FROM entity_mirror
