-- Reference result of the exclude_system_objects query, for checking the Spark job on DuckDB.
WITH ev AS (SELECT DISTINCT * FROM ddl_events),
cat AS (SELECT DISTINCT * FROM catalog_objects)
SELECT e.source_name, e.event_seq, e.object_id, o.object_id IS NULL AS is_dropped
FROM ev e
JOIN source_databases d ON d.source_name = e.source_name AND d.database_id = e.database_id
LEFT JOIN cat o ON o.source_name = e.source_name AND o.object_id = e.object_id
WHERE e.event_class IN (46, 47, 164) AND e.event_subclass = 0
  AND e.object_type_code IN (17993, 18004, 20038, 8272, 8277, 8278, 22868)
  AND (o.type IS NULL OR rtrim(o.type) <> 'S')
