-- Reference result of the catalog_inventory query, for checking the Spark job on DuckDB.
WITH cat AS (SELECT DISTINCT * FROM catalog_objects),
inventory AS (
  SELECT o.source_name, d.db_name, lower(rtrim(CASE WHEN o.schema_name = 'dbo' THEN coalesce(tt.name, o.name) ELSE o.schema_name || '.' || coalesce(tt.name, o.name) END)) AS name_key, CASE WHEN o.schema_name = 'dbo' THEN coalesce(tt.name, o.name) ELSE o.schema_name || '.' || coalesce(tt.name, o.name) END AS obj_name,
         rtrim(o.type) AS object_type, o.object_id,
         TIMESTAMP '1900-01-01 00:00:00' AS last_change_time, '' AS last_operation,
         '初始化源代码' AS operation_text
  FROM cat o
  LEFT JOIN table_types tt
    ON tt.source_name = o.source_name AND tt.type_table_object_id = o.object_id
  JOIN source_databases d ON d.source_name = o.source_name AND d.capture_enabled = 1
  WHERE rtrim(o.type) IN ('IF', 'TF', 'FN', 'P', 'U', 'V', 'TT'))
SELECT * FROM inventory
