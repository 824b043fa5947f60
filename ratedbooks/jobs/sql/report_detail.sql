SELECT * EXCLUDE (pkid_, cdicode, inventory_once) FROM detail_records
