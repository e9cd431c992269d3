-- Reference result of the create_table_ddl query, for checking the Spark job on DuckDB.
WITH cat AS (SELECT DISTINCT * FROM catalog_objects),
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
tables AS (
  SELECT source_name, object_id,
         CASE WHEN schema_name = 'dbo' THEN name ELSE schema_name || '.' || name END AS qualified_name
  FROM cat WHERE rtrim(type) = 'U'),
created AS (
  SELECT t.source_name, t.object_id, t.qualified_name,
         'CREATE TABLE ' || t.qualified_name || chr(10) || '(' || chr(10) || coalesce(cl.col_list, '')
         || chr(10) || ')' || chr(10) || 'GO' || chr(10) || chr(10) AS table_ddl
  FROM tables t LEFT JOIN collist cl USING (source_name, object_id))
SELECT * FROM created
