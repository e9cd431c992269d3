-- Reference result of the resolve_table_type_names query, for checking the Spark job on DuckDB.
WITH cat AS (SELECT DISTINCT * FROM catalog_objects)
SELECT o.source_name, o.object_id, o.schema_name, o.type, coalesce(tt.name, o.name) AS resolved_name
FROM cat o LEFT JOIN table_types tt
  ON tt.source_name = o.source_name AND tt.type_table_object_id = o.object_id
