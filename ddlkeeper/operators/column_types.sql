-- Reference result of the column_types query, for checking the Spark job on DuckDB.
WITH cols AS (SELECT DISTINCT * FROM table_columns),
typed AS (
  SELECT c.source_name, c.object_id, c.column_id, c.name AS column_name, c.type_id,
         t.name AS type_name, c.length, c.prec, c.scale, c.is_nullable, c.is_identity
  FROM cols c JOIN type_names t ON t.source_name = c.source_name AND t.type_id = c.type_id)
SELECT * FROM typed
