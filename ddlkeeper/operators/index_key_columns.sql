-- Reference result of the index_key_columns query, for checking the Spark job on DuckDB.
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
  WHERE k.index_id <> 0)
SELECT * FROM keycols
