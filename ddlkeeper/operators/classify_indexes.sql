-- Reference result of the classify_indexes query, for checking the Spark job on DuckDB.
WITH cat AS (SELECT DISTINCT * FROM catalog_objects),
classes AS (
  SELECT i.source_name, i.object_id, i.index_id, i.name AS index_name,
         CASE WHEN EXISTS (SELECT 1 FROM cat o WHERE o.source_name = i.source_name AND rtrim(o.type) = 'UQ' AND lower(rtrim(o.name)) = lower(rtrim(i.name))) THEN 'UNIQUE'
              WHEN EXISTS (SELECT 1 FROM cat o WHERE o.source_name = i.source_name AND rtrim(o.type) = 'PK' AND lower(rtrim(o.name)) = lower(rtrim(i.name))) THEN 'PRIMARY KEY'
              ELSE 'INDEX' END AS kind,
         CASE WHEN i.index_id = 1 THEN 'CLUSTERED' ELSE 'NONCLUSTERED' END AS clustering
  FROM index_defs i WHERE i.index_id > 0)
SELECT * FROM classes
