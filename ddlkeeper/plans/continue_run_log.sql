-- Reference result of the continue_run_log query, for checking the Spark job on DuckDB.
WITH calls(call_no, cut) AS (
  VALUES (1, TIMESTAMP '2026-05-17'), (2, TIMESTAMP '2026-05-24'), (3, TIMESTAMP '9999-01-01')),
runs AS (
  SELECT c.call_no, r.* FROM (SELECT DISTINCT * FROM run_results) r JOIN calls c ON r.run_time < c.cut),
last_run AS (
  SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY call_no, source_name ORDER BY run_seq DESC) = 1),
last_ok AS (
  SELECT * FROM runs WHERE is_success
  QUALIFY row_number() OVER (PARTITION BY call_no, source_name ORDER BY run_seq DESC) = 1),
logged AS (
  SELECT r.call_no, r.source_name, count(*) AS n
  FROM runs r JOIN source_settings s ON s.source_name = r.source_name AND s.id IS NOT NULL
  WHERE r.is_success IS NOT NULL AND r.error_desc IS NOT NULL AND r.last_change_time IS NOT NULL
  GROUP BY r.call_no, r.source_name)
SELECT c.call_no, s.source_name,
       CASE WHEN l.run_seq IS NULL THEN s.last_update ELSE l.run_time END AS last_update,
       CASE WHEN k.run_seq IS NULL THEN s.last_change_time ELSE k.last_change_time END AS last_change_time,
       CASE WHEN k.run_seq IS NULL THEN s.last_success_time ELSE k.run_time END AS last_success_time,
       CASE WHEN l.run_seq IS NULL THEN s.is_last_success ELSE l.is_success END AS is_last_success,
       coalesce(g.n, 0) AS n_logged
FROM source_settings s CROSS JOIN calls c
LEFT JOIN last_run l ON l.call_no = c.call_no AND l.source_name = s.source_name
LEFT JOIN last_ok k ON k.call_no = c.call_no AND k.source_name = s.source_name
LEFT JOIN logged g ON g.call_no = c.call_no AND g.source_name = s.source_name
