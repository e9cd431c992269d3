-- Reference result of the check_change_set query, for checking the Spark job on DuckDB.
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
win AS (SELECT *, lower(rtrim(obj_name)) AS name_key FROM acc WHERE change_time > TIMESTAMP '2026-05-01 00:00:00'),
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
cols AS (SELECT DISTINCT * FROM table_columns),
typed AS (
  SELECT c.source_name, c.object_id, c.column_id, c.name AS column_name, c.type_id,
         t.name AS type_name, c.length, c.prec, c.scale, c.is_nullable, c.is_identity
  FROM cols c JOIN type_names t ON t.source_name = c.source_name AND t.type_id = c.type_id),
rendered AS (
  SELECT source_name, object_id, column_id,
         '       [' || column_name || '] ' ||
         CASE WHEN type_id IN (175, 62, 239, 59, 122, 165, 173) THEN '[' || type_name || '] (' || CAST(prec AS VARCHAR) || ')'
              WHEN type_id = 231 AND length = -1 THEN '[ntext]'
              WHEN type_id = 231 THEN '[' || type_name || '] (' || CAST(prec AS VARCHAR) || ')'
              WHEN type_id = 167 AND length = -1 THEN '[text]'
              WHEN type_id = 167 THEN '[' || type_name || '] (' || CAST(prec AS VARCHAR) || ')'
              WHEN type_id IN (106, 108)
                THEN '[' || type_name || '] (' || CAST(prec AS VARCHAR) || ','
                     || CAST(scale AS VARCHAR) || ')'
              ELSE '[' || type_name || ']' END ||
         CASE WHEN is_nullable THEN ' null' ELSE ' not null ' END ||
         CASE WHEN is_identity THEN ' identity' ELSE '' END AS column_line
  FROM typed),
collist AS (
  SELECT source_name, object_id,
         string_agg(column_line, ',' || chr(10) ORDER BY column_id) AS col_list
  FROM rendered GROUP BY source_name, object_id),
keycols AS (
  SELECT k.source_name, k.object_id, k.index_id, k.column_id, k.key_no, i.name AS index_name,
         o.name AS table_name, c.name AS column_name
  FROM index_keys k
  JOIN index_defs i
    ON i.source_name = k.source_name AND i.object_id = k.object_id AND i.index_id = k.index_id
  LEFT JOIN cat o ON o.source_name = k.source_name AND o.object_id = k.object_id
  LEFT JOIN cols c
    ON c.source_name = k.source_name AND c.object_id = k.object_id AND c.column_id = k.column_id
  WHERE k.index_id <> 0),
classes AS (
  SELECT i.source_name, i.object_id, i.index_id, i.name AS index_name,
         CASE WHEN EXISTS (SELECT 1 FROM cat o WHERE o.source_name = i.source_name AND rtrim(o.type) = 'UQ' AND lower(rtrim(o.name)) = lower(rtrim(i.name))) THEN 'UNIQUE'
              WHEN EXISTS (SELECT 1 FROM cat o WHERE o.source_name = i.source_name AND rtrim(o.type) = 'PK' AND lower(rtrim(o.name)) = lower(rtrim(i.name))) THEN 'PRIMARY KEY'
              ELSE 'INDEX' END AS kind,
         CASE WHEN i.index_id = 1 THEN 'CLUSTERED' ELSE 'NONCLUSTERED' END AS clustering
  FROM index_defs i WHERE i.index_id > 0),
blocks AS (
  SELECT k.source_name, k.object_id, k.index_id,
         CASE WHEN c.kind = 'INDEX'
              THEN 'CREATE ' || c.clustering || ' INDEX ' || k.index_name || ' ON ' || k.table_name
              ELSE 'ALTER TABLE ' || k.table_name || ' ADD CONSTRAINT ' || k.index_name || ' '
                   || c.kind || ' ' || c.clustering END
         || chr(10) || '(' || chr(10) || k.key_text || ')' || chr(10) || 'GO' || chr(10) AS block
  FROM (SELECT source_name, object_id, index_id, max(index_name) AS index_name,
               max(table_name) AS table_name,
               string_agg(CASE WHEN kpos = 1 THEN '    ' ELSE '    ,' END || column_name || chr(10),
                          '' ORDER BY key_no, column_id) AS key_text
        FROM (SELECT *, row_number() OVER (PARTITION BY source_name, object_id, index_id
                                           ORDER BY key_no, column_id) AS kpos
              FROM keycols WHERE column_name IS NOT NULL)
        GROUP BY source_name, object_id, index_id) k
  JOIN classes c
    ON c.source_name = k.source_name AND c.object_id = k.object_id AND c.index_id = k.index_id),
idxddl AS (
  SELECT source_name, object_id,
         coalesce(string_agg(block, '' ORDER BY index_id), '') || chr(10) AS index_ddl
  FROM blocks GROUP BY source_name, object_id),
defs AS (
  SELECT d.source_name, d.parent_object_id AS table_id, d.object_id AS constraint_id,
         d.name AS constraint_name, c.column_id, c.name AS column_name, p.name AS table_name,
         t.definition AS default_text
  FROM cat d
  JOIN object_texts t ON t.source_name = d.source_name AND t.object_id = d.object_id
  JOIN cols c ON c.source_name = d.source_name AND c.object_id = d.parent_object_id
             AND c.default_object_id = d.object_id
  LEFT JOIN cat p ON p.source_name = d.source_name AND p.object_id = d.parent_object_id
  WHERE rtrim(d.type) = 'D'),
defddl AS (
  SELECT source_name, table_id AS object_id,
         coalesce(string_agg('ALTER TABLE ' || table_name || ' ADD CONSTRAINT ' || constraint_name
                             || ' default ' || default_text || ' for ' || column_name || chr(10)
                             || 'GO' || chr(10), '' ORDER BY column_id, constraint_id), '')
           AS default_ddl
  FROM defs GROUP BY source_name, table_id),
nameidx AS (
  SELECT source_name,
         lower(rtrim(CASE WHEN schema_name = 'dbo' THEN name ELSE schema_name || '.' || name END))
           AS name_key,
         max(object_id) AS resolved_id
  FROM cat GROUP BY 1, 2),
coded AS (
  SELECT r.*, n.resolved_id,
         CASE WHEN r.object_type <> 'U'
              THEN 'USE ' || r.db_name || chr(10) || 'GO' || chr(10) || coalesce(t.definition, '')
              WHEN n.resolved_id IS NULL THEN 'TABLE IS DROPPED'
              ELSE 'USE ' || r.db_name || chr(10) || 'GO' || chr(10) || chr(10) || 'CREATE TABLE '
                   || r.obj_name || chr(10) || '(' || chr(10) || coalesce(cl.col_list, '') || chr(10)
                   || ')' || chr(10) || 'GO' || chr(10) || chr(10) || coalesce(ix.index_ddl, '')
                   || coalesce(df.default_ddl, '') || chr(10) END AS source_code
  FROM summary r
  LEFT JOIN object_texts t
    ON r.object_type <> 'U' AND t.source_name = r.source_name AND t.object_id = r.object_id
  LEFT JOIN nameidx n
    ON r.object_type = 'U' AND n.source_name = r.source_name AND n.name_key = r.name_key
  LEFT JOIN collist cl ON cl.source_name = r.source_name AND cl.object_id = n.resolved_id
  LEFT JOIN idxddl ix ON ix.source_name = r.source_name AND ix.object_id = n.resolved_id
  LEFT JOIN defddl df ON df.source_name = r.source_name AND df.object_id = n.resolved_id),
cs AS (SELECT source_name, db_name, name_key, replace(obj_name, ' ', '') AS obj_name, rtrim(object_type) AS object_type, object_id, last_change_time, last_operation, operation_text, source_code FROM coded)
SELECT source_name, name_key, object_type, 'not_null' AS rule, 'obj_name' AS column_name FROM cs WHERE obj_name IS NULL
UNION ALL
SELECT source_name, name_key, object_type, 'not_null' AS rule, 'object_type' AS column_name FROM cs WHERE object_type IS NULL
UNION ALL
SELECT source_name, name_key, object_type, 'max_length', 'db_name' FROM cs WHERE length(db_name) > 50
UNION ALL
SELECT source_name, name_key, object_type, 'max_length', 'obj_name' FROM cs WHERE length(obj_name) > 256
UNION ALL
SELECT source_name, name_key, object_type, 'max_length', 'object_type' FROM cs WHERE length(object_type) > 10
UNION ALL
SELECT source_name, name_key, object_type, 'max_length', 'last_operation' FROM cs WHERE length(last_operation) > 40
UNION ALL
SELECT c.source_name, c.name_key, c.object_type, 'primary_key', 'obj_name' FROM cs c
JOIN (SELECT source_name, db_name, obj_name, object_type FROM cs GROUP BY ALL HAVING count(*) > 1) d
  ON d.source_name = c.source_name AND d.db_name = c.db_name AND d.obj_name = c.obj_name
 AND d.object_type = c.object_type
