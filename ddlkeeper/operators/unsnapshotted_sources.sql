-- Reference result of the unsnapshotted_sources query, for checking the Spark job on DuckDB.
SELECT s.source_name,
       CASE WHEN d.source_name IS NULL THEN 'no_snapshot' ELSE 'capture_off' END AS reason,
       (SELECT count(DISTINCT event_seq) FROM ddl_events e WHERE e.source_name = s.source_name)
         AS n_events
FROM source_settings s
LEFT JOIN source_databases d ON d.source_name = s.source_name
WHERE s.is_enabled AND (d.source_name IS NULL OR d.capture_enabled IS DISTINCT FROM 1)
