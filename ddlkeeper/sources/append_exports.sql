-- Reference result of the append_exports query, for checking the Spark job on DuckDB.
WITH held AS (
  SELECT DISTINCT l.event_seq, x.export_id, x.exported_at
  FROM export_events l JOIN trace_exports x ON x.export_id = l.export_id
  WHERE l.event_seq IN (SELECT event_seq FROM ddl_events)),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY event_seq ORDER BY exported_at, export_id) AS place
  FROM held),
counts AS (
  SELECT export_id, count(*) AS n_events, count(*) FILTER (WHERE place = 1) AS n_new
  FROM numbered GROUP BY export_id)
SELECT x.export_id, x.exported_at, coalesce(c.n_events, 0) AS n_events, coalesce(c.n_new, 0) AS n_new,
       coalesce(c.n_events - c.n_new, 0) AS n_repeated,
       CAST(sum(coalesce(c.n_new, 0)) OVER (ORDER BY x.exported_at, x.export_id) AS BIGINT) AS n_stored
FROM trace_exports x LEFT JOIN counts c ON c.export_id = x.export_id
