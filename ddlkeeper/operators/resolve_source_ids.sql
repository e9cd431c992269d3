-- Reference result of the resolve_source_ids query, for checking the Spark job on DuckDB.
WITH resolved AS (
  SELECT r.*, s.id AS source_id, s.source_name IS NOT NULL AS known
  FROM (SELECT DISTINCT * FROM run_results) r
  LEFT JOIN source_settings s ON s.source_name = r.source_name)
SELECT run_seq, source_name, source_id, known FROM resolved
