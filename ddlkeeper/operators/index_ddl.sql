-- Reference result of the index_ddl query, for checking the Spark job on DuckDB.
WITH cat AS (SELECT DISTINCT * FROM catalog_objects),
cols AS (SELECT DISTINCT * FROM table_columns),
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
  FROM blocks GROUP BY source_name, object_id)
SELECT * FROM idxddl
