-- Reference result of the record_runs query, for checking the Spark job on DuckDB.
WITH resolved AS (
  SELECT r.*, s.id AS source_id, s.source_name IS NOT NULL AS known
  FROM (SELECT DISTINCT * FROM run_results) r
  LEFT JOIN source_settings s ON s.source_name = r.source_name)
SELECT run_seq, source_name,
       known AND source_id IS NOT NULL AND is_success IS NOT NULL AND error_desc IS NOT NULL
         AND last_change_time IS NOT NULL AS logged,
       CASE WHEN NOT known THEN 'unknown_source' WHEN source_id IS NULL THEN 'null_source_id'
            WHEN is_success IS NULL OR error_desc IS NULL OR last_change_time IS NULL THEN 'null_value'
       END AS reason,
       known AS state_updated
FROM resolved
