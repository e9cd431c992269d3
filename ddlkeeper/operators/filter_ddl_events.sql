-- Reference result of the filter_ddl_events query, for checking the Spark job on DuckDB.
WITH ev AS (SELECT DISTINCT * FROM ddl_events)
SELECT e.source_name, e.event_seq, d.db_name, e.object_id, e.object_name, e.object_type_code,
       e.event_class, e.start_time
FROM ev e JOIN source_databases d ON d.source_name = e.source_name AND d.database_id = e.database_id
WHERE e.event_class IN (46, 47, 164) AND e.event_subclass = 0
  AND e.object_type_code IN (17993, 18004, 20038, 8272, 8277, 8278, 22868)
