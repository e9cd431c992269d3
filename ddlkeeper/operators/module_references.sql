-- Reference result of the module_references query, for checking the Spark job on DuckDB.
WITH cat AS (SELECT DISTINCT * FROM catalog_objects),
resolved AS (
  SELECT o.source_name, o.object_id, o.schema_name, rtrim(o.type) AS object_type,
         coalesce(tt.name, o.name) AS name
  FROM cat o
  LEFT JOIN table_types tt
    ON tt.source_name = o.source_name AND tt.type_table_object_id = o.object_id),
modules AS (
  SELECT r.source_name, r.object_id, r.object_type, t.definition,
         lower(rtrim(CASE WHEN r.schema_name = 'dbo' THEN r.name
                          ELSE r.schema_name || '.' || r.name END)) AS name_key
  FROM resolved r
  JOIN source_databases d ON d.source_name = r.source_name AND d.capture_enabled = 1
  JOIN object_texts t ON t.source_name = r.source_name AND t.object_id = r.object_id
  WHERE r.object_type IN ('P', 'V', 'FN', 'IF', 'TF')),
-- Every name with the dot before it, if any: chains of parts joined by single dots.
chains AS (
  SELECT source_name, object_id, object_type, name_key,
         unnest(regexp_extract_all(definition,
           '\.?(?:\[[^\[\]]+\]|[\p{L}\p{Nd}_]+)(?:\.(?:\[[^\[\]]+\]|[\p{L}\p{Nd}_]+))*')) AS chain
  FROM modules),
parts AS (
  SELECT *, regexp_extract_all(chain, '\[[^\[\]]+\]|[\p{L}\p{Nd}_]+') AS part
  FROM chains WHERE chain NOT LIKE '.%'),
mentions AS (
  SELECT p.source_name, p.object_id, p.object_type, p.name_key,
         lower(trim(part[1], '[]')) AS schema_name, lower(rtrim(trim(part[2], '[]'))) AS name
  FROM parts p WHERE len(part) = 2),
refs AS (
  SELECT *, CASE WHEN schema_name = 'dbo' THEN name ELSE schema_name || '.' || name END AS ref_key
  FROM mentions m
  WHERE EXISTS (SELECT 1 FROM cat o
                WHERE o.source_name = m.source_name AND lower(o.schema_name) = m.schema_name))
SELECT source_name, object_id, name_key, object_type, ref_key, count(*) AS n_mentions,
       EXISTS (SELECT 1 FROM resolved r
               WHERE r.source_name = refs.source_name
                 AND lower(rtrim(CASE WHEN lower(r.schema_name) = 'dbo' THEN r.name
                                      ELSE r.schema_name || '.' || r.name END)) = refs.ref_key) AS in_catalog
FROM refs
WHERE ref_key <> name_key
GROUP BY source_name, object_id, name_key, object_type, ref_key
