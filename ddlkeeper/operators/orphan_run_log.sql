-- Reference result of the orphan_run_log query, for checking the Spark job on DuckDB.
SELECT source_id, count(*) AS n_rows, min(update_time) AS first_update, max(update_time) AS last_update
FROM run_log
WHERE source_id NOT IN (SELECT id FROM source_settings WHERE id IS NOT NULL)
GROUP BY source_id
