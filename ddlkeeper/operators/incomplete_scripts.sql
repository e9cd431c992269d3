-- Reference result of the incomplete_scripts query, for checking the Spark job on DuckDB.
WITH objects AS (SELECT DISTINCT * FROM catalog_objects),
cols AS (SELECT DISTINCT * FROM table_columns),
inventory AS (
  SELECT DISTINCT o.source_name, o.object_id, d.db_name, rtrim(o.type) AS object_type,
         CASE WHEN o.schema_name <> 'dbo' THEN o.schema_name || '.' ELSE '' END
           || coalesce(t.name, o.name) AS obj_name
  FROM objects o
  JOIN source_databases d ON d.source_name = o.source_name AND d.capture_enabled = 1
  LEFT JOIN table_types t
    ON t.source_name = o.source_name AND t.type_table_object_id = o.object_id
  WHERE rtrim(o.type) IN ('U', 'P', 'V', 'FN', 'IF', 'TF', 'TT')),
defaults AS (
  SELECT DISTINCT c.source_name, c.object_id, c.column_id, c.default_object_id,
         x.definition AS default_text
  FROM cols c
  JOIN objects o ON o.source_name = c.source_name AND o.object_id = c.default_object_id
    AND o.parent_object_id = c.object_id AND rtrim(o.type) = 'D'
  JOIN object_texts x ON x.source_name = o.source_name AND x.object_id = o.object_id),
keys AS (
  SELECT DISTINCT k.source_name, k.object_id, k.index_id, k.column_id, k.key_no,
         c.name AS column_name
  FROM index_keys k
  JOIN index_defs i USING (source_name, object_id, index_id)
  LEFT JOIN cols c USING (source_name, object_id, column_id)
  WHERE k.index_id <> 0),
lost AS (
  SELECT c.source_name, c.object_id, 'column' AS reason FROM cols c
  WHERE NOT EXISTS (SELECT 1 FROM type_names t
                    WHERE t.source_name = c.source_name AND t.type_id = c.type_id)
  UNION ALL
  SELECT source_name, object_id, 'index_key' FROM keys WHERE column_name IS NULL
  UNION ALL
  SELECT c.source_name, c.object_id, 'default' FROM cols c
  WHERE c.default_object_id <> 0 AND NOT EXISTS (
    SELECT 1 FROM defaults d
    WHERE d.source_name = c.source_name AND d.object_id = c.object_id
      AND d.column_id = c.column_id AND d.default_object_id = c.default_object_id
      AND d.default_text IS NOT NULL))
SELECT i.source_name, i.object_id, i.obj_name, i.object_type, l.reason, count(*) AS n_lost
FROM inventory i JOIN lost l USING (source_name, object_id)
WHERE i.object_type = 'U'
GROUP BY ALL
UNION ALL
SELECT i.source_name, i.object_id, i.obj_name, i.object_type, 'definition', 1
FROM inventory i
WHERE i.object_type <> 'U' AND NOT EXISTS (
  SELECT 1 FROM object_texts x
  WHERE x.source_name = i.source_name AND x.object_id = i.object_id AND x.definition IS NOT NULL)
