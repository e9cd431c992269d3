-- Reference result of the add_baseline query, for checking the Spark job on DuckDB.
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
    AND (o.type IS NULL OR rtrim(o.type) <> 'S')),
win AS (SELECT *, lower(rtrim(obj_name)) AS name_key FROM acc WHERE TRUE),
lines AS (
  SELECT *, replace(replace(replace(replace('变更时间:' || strftime(change_time, '%Y-%m-%d %H:%M:%S') || ' 操作账号：' || login_name || ' 变更操作：' || operation || ' 服务器名称：' || server_name,
         '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), chr(13), '&#x0D;') AS esc
  FROM win),
grp AS (
  SELECT source_name, db_name, name_key, object_type, max(object_id) AS object_id,
         max(change_time) AS last_change_time, count(*) AS event_count,
         string_agg(esc || chr(10), '' ORDER BY change_time, event_seq) AS operation_text
  FROM lines GROUP BY source_name, db_name, name_key, object_type),
lastev AS (
  SELECT source_name, name_key, object_type, obj_name, operation AS last_operation
  FROM (SELECT *, row_number() OVER (PARTITION BY source_name, name_key, object_type
                                     ORDER BY change_time DESC, event_seq DESC) AS rn
        FROM win)
  WHERE rn = 1),
summary AS (
  SELECT g.source_name, g.db_name, g.name_key, l.obj_name, g.object_type, g.object_id,
         g.last_change_time, l.last_operation, g.operation_text
  FROM grp g JOIN lastev l
    ON l.source_name = g.source_name AND l.name_key IS NOT DISTINCT FROM g.name_key
   AND l.object_type = g.object_type),
inventory AS (
  SELECT o.source_name, d.db_name, lower(rtrim(CASE WHEN o.schema_name = 'dbo' THEN coalesce(tt.name, o.name) ELSE o.schema_name || '.' || coalesce(tt.name, o.name) END)) AS name_key, CASE WHEN o.schema_name = 'dbo' THEN coalesce(tt.name, o.name) ELSE o.schema_name || '.' || coalesce(tt.name, o.name) END AS obj_name,
         rtrim(o.type) AS object_type, o.object_id,
         TIMESTAMP '1900-01-01 00:00:00' AS last_change_time, '' AS last_operation,
         '初始化源代码' AS operation_text
  FROM cat o
  LEFT JOIN table_types tt
    ON tt.source_name = o.source_name AND tt.type_table_object_id = o.object_id
  JOIN source_databases d ON d.source_name = o.source_name AND d.capture_enabled = 1
  WHERE rtrim(o.type) IN ('IF', 'TF', 'FN', 'P', 'U', 'V', 'TT')),
unchanged AS (
  SELECT i.* FROM inventory i
  WHERE NOT EXISTS (SELECT 1 FROM summary s WHERE s.source_name = i.source_name
                    AND s.name_key = i.name_key AND s.object_type = i.object_type)),
baselined AS (
  SELECT source_name, db_name, name_key, obj_name, object_type, object_id, last_change_time, last_operation, operation_text FROM summary
  UNION ALL
  SELECT source_name, db_name, name_key, obj_name, object_type, object_id, last_change_time, last_operation, operation_text FROM (
    SELECT *, row_number() OVER (PARTITION BY source_name, name_key, object_type
                                 ORDER BY object_id DESC) AS rn FROM unchanged)
  WHERE rn = 1)
SELECT * FROM baselined
