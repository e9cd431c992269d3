-- Reference result of the check_settings query, for checking the Spark job on DuckDB.
SELECT DISTINCT * FROM (
SELECT source_name, 'not_null' AS rule, 'source_name' AS column_name FROM source_settings WHERE source_name IS NULL
UNION ALL
SELECT source_name, 'not_null' AS rule, 'source_type' AS column_name FROM source_settings WHERE source_type IS NULL
UNION ALL
SELECT source_name, 'not_null' AS rule, 'connection_string' AS column_name FROM source_settings WHERE connection_string IS NULL
UNION ALL
SELECT source_name, 'not_null' AS rule, 'local_path' AS column_name FROM source_settings WHERE local_path IS NULL
UNION ALL
SELECT source_name, 'not_null' AS rule, 'vcs_type' AS column_name FROM source_settings WHERE vcs_type IS NULL
UNION ALL
SELECT source_name, 'not_null' AS rule, 'vcs_exe' AS column_name FROM source_settings WHERE vcs_exe IS NULL
UNION ALL
SELECT source_name, 'not_null' AS rule, 'poll_interval' AS column_name FROM source_settings WHERE poll_interval IS NULL
UNION ALL
SELECT source_name, 'not_null' AS rule, 'is_enabled' AS column_name FROM source_settings WHERE is_enabled IS NULL
UNION ALL
SELECT source_name, 'max_length', 'source_name' FROM source_settings WHERE length(source_name) > 50
UNION ALL
SELECT source_name, 'max_length', 'source_type' FROM source_settings WHERE length(source_type) > 20
UNION ALL
SELECT source_name, 'max_length', 'connection_string' FROM source_settings WHERE length(connection_string) > 200
UNION ALL
SELECT source_name, 'max_length', 'local_path' FROM source_settings WHERE length(local_path) > 200
UNION ALL
SELECT source_name, 'max_length', 'vcs_type' FROM source_settings WHERE length(vcs_type) > 200
UNION ALL
SELECT source_name, 'max_length', 'vcs_exe' FROM source_settings WHERE length(vcs_exe) > 200
UNION ALL
SELECT source_name, 'max_length', 'vcs_path' FROM source_settings WHERE length(vcs_path) > 200
UNION ALL
SELECT source_name, 'primary_key', 'source_name' FROM source_settings
WHERE source_name IN (SELECT source_name FROM source_settings GROUP BY 1 HAVING count(*) > 1)
)
