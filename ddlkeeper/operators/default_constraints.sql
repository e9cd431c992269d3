-- Reference result of the default_constraints query, for checking the Spark job on DuckDB.
WITH cat AS (SELECT DISTINCT * FROM catalog_objects),
cols AS (SELECT DISTINCT * FROM table_columns),
defs AS (
  SELECT d.source_name, d.parent_object_id AS table_id, d.object_id AS constraint_id,
         d.name AS constraint_name, c.column_id, c.name AS column_name, p.name AS table_name,
         t.definition AS default_text
  FROM cat d
  JOIN object_texts t ON t.source_name = d.source_name AND t.object_id = d.object_id
  JOIN cols c ON c.source_name = d.source_name AND c.object_id = d.parent_object_id
             AND c.default_object_id = d.object_id
  LEFT JOIN cat p ON p.source_name = d.source_name AND p.object_id = d.parent_object_id
  WHERE rtrim(d.type) = 'D')
SELECT source_name, table_id, constraint_id, constraint_name, column_id, column_name, table_name,
       default_text
FROM defs
