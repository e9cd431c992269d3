-- Reference result of the changes_by_day query, for checking the Spark job on DuckDB.
WITH ev AS (SELECT DISTINCT * FROM ddl_events),
cat AS (SELECT DISTINCT * FROM catalog_objects),
acc AS (
  SELECT e.source_name, e.event_seq, d.db_name,
         CASE WHEN o.schema_name IS NOT NULL AND o.schema_name <> 'dbo'
              THEN o.schema_name || '.' || e.object_name ELSE e.object_name END AS obj_name,
         CASE e.object_type_code WHEN 17993 THEN 'IF' WHEN 18004 THEN 'TF' WHEN 20038 THEN 'FN'
              WHEN 8272 THEN 'P' WHEN 8277 THEN 'U' WHEN 8278 THEN 'V' WHEN 22868 THEN 'TT' END
           AS object_type,
         e.object_id, e.start_time AS change_time,
         CASE e.event_class WHEN 46 THEN 'CREATE' WHEN 47 THEN 'DROP' WHEN 164 THEN 'ALTER' END
           AS operation,
         e.server_name, e.login_name, e.application_name
  FROM ev e
  JOIN source_databases d
    ON d.source_name = e.source_name AND d.database_id = e.database_id AND d.capture_enabled = 1
  LEFT JOIN cat o ON o.source_name = e.source_name AND o.object_id = e.object_id
  WHERE e.event_class IN (46, 47, 164) AND e.event_subclass = 0
    AND e.object_type_code IN (17993, 18004, 20038, 8272, 8277, 8278, 22868)
    AND (o.type IS NULL OR rtrim(o.type) <> 'S'))
SELECT source_name, CAST(change_time AS DATE) AS change_date, operation, count(*) AS n_events,
       count(DISTINCT (lower(rtrim(obj_name)), object_type)) AS n_objects
FROM acc GROUP BY 1, 2, 3
