-- Reference result of the data_dictionary query, for checking the Spark job on DuckDB.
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
primary_keys AS (
  SELECT i.source_name, i.object_id, min(i.index_id) AS index_id
  FROM index_defs i
  WHERE i.index_id > 0
    AND EXISTS (SELECT 1 FROM objects o WHERE o.source_name = i.source_name
                AND rtrim(o.type) = 'PK' AND lower(rtrim(o.name)) = lower(rtrim(i.name)))
    AND NOT EXISTS (SELECT 1 FROM objects o WHERE o.source_name = i.source_name
                    AND rtrim(o.type) = 'UQ' AND lower(rtrim(o.name)) = lower(rtrim(i.name)))
  GROUP BY ALL),
places AS (
  SELECT source_name, object_id, column_id,
         row_number() OVER (PARTITION BY source_name, object_id ORDER BY key_no, column_id) AS place
  FROM keys JOIN primary_keys USING (source_name, object_id, index_id)
  WHERE column_name IS NOT NULL)
SELECT c.source_name, c.object_id, c.column_id, i.db_name, i.obj_name AS table_name,
       c.name AS column_name, t.name AS type_name, c.length, c.prec, c.scale, c.is_nullable,
       c.is_identity, d.default_text, p.place AS pk_position,
       (SELECT count(DISTINCT k.index_id) FROM keys k
        WHERE k.source_name = c.source_name AND k.object_id = c.object_id
          AND k.column_id = c.column_id AND k.column_name IS NOT NULL) AS n_indexes
FROM cols c
JOIN inventory i ON i.source_name = c.source_name AND i.object_id = c.object_id
  AND i.object_type = 'U'
LEFT JOIN type_names t ON t.source_name = c.source_name AND t.type_id = c.type_id
LEFT JOIN defaults d ON d.source_name = c.source_name AND d.object_id = c.object_id
  AND d.column_id = c.column_id AND d.default_object_id = c.default_object_id
LEFT JOIN places p ON p.source_name = c.source_name AND p.object_id = c.object_id
  AND p.column_id = c.column_id
