-- Reference result of the failing_sources query, for checking the Spark job on DuckDB.
WITH heads AS (
  SELECT source_id, arg_max(is_success, id) AS last_ok,
         max(id) FILTER (WHERE is_success) AS ok_id
  FROM run_log GROUP BY source_id)
SELECT h.source_id,
       (SELECT count(*) FROM run_log l WHERE l.source_id = h.source_id
          AND (h.ok_id IS NULL OR l.id > h.ok_id)) AS failure_streak,
       (SELECT l.update_time FROM run_log l WHERE l.id = h.ok_id) AS last_success_time,
       coalesce((SELECT list_sort(list(s.source_name)) FROM source_settings s WHERE s.id = h.source_id),
                []::VARCHAR[]) AS source_names
FROM heads h WHERE h.last_ok = FALSE
