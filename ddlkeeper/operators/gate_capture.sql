-- Reference result of the gate_capture query, for checking the Spark job on DuckDB.
SELECT source_name, database_id, db_name FROM source_databases
WHERE capture_enabled = 1
