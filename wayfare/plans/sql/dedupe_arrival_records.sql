SELECT DISTINCT * FROM arrival_records
