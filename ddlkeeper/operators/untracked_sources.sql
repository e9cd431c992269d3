-- Reference result of the untracked_sources query, for checking the Spark job on DuckDB.
WITH names AS (SELECT source_name FROM source_databases UNION SELECT source_name FROM ddl_events)
SELECT n.source_name,
       EXISTS (SELECT 1 FROM source_databases d WHERE d.source_name = n.source_name) AS has_snapshot,
       (SELECT count(DISTINCT event_seq) FROM ddl_events e WHERE e.source_name = n.source_name)
         AS n_events
FROM names n
WHERE n.source_name NOT IN (SELECT source_name FROM source_settings)
