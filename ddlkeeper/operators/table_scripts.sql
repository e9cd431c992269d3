-- Reference result of the table_scripts query, for checking the Spark job on DuckDB.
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
tables AS (
  SELECT source_name, object_id,
         CASE WHEN schema_name = 'dbo' THEN name ELSE schema_name || '.' || name END AS qualified_name
  FROM cat WHERE rtrim(type) = 'U'),
created AS (
  SELECT t.source_name, t.object_id, t.qualified_name,
         'CREATE TABLE ' || t.qualified_name || chr(10) || '(' || chr(10) || coalesce(cl.col_list, '')
         || chr(10) || ')' || chr(10) || 'GO' || chr(10) || chr(10) AS table_ddl
  FROM tables t LEFT JOIN collist cl USING (source_name, object_id)),
tscripts AS (
  SELECT c.source_name, c.object_id,
         'USE ' || d.db_name || chr(10) || 'GO' || chr(10) || chr(10) || c.table_ddl
         || coalesce(ix.index_ddl, '') || coalesce(df.default_ddl, '') || chr(10) AS source_code
  FROM created c
  JOIN source_databases d ON d.source_name = c.source_name
  LEFT JOIN idxddl ix ON ix.source_name = c.source_name AND ix.object_id = c.object_id
  LEFT JOIN defddl df ON df.source_name = c.source_name AND df.object_id = c.object_id)
SELECT * FROM tscripts
