-- Reference result of the watermark_loss query, for checking the Spark job on DuckDB.
WITH ev AS (SELECT DISTINCT * FROM ddl_events),
cat AS (SELECT DISTINCT * FROM catalog_objects),
acc AS (
  SELECT e.source_name, e.event_seq, d.db_name,
         CASE WHEN o.schema_name IS NOT NULL AND o.schema_name <> 'dbo'
              THEN o.schema_name || '.' || e.object_name ELSE e.object_name END AS obj_name,
         CASE e.object_type_code WHEN 17993 THEN 'IF' WHEN 18004 THEN 'TF' WHEN 20038 THEN 'FN'
              WHEN 8272 THEN 'P' WHEN 8277 THEN 'U' WHEN 8278 THEN 'V' WHEN 22868 THEN 'TT' END
           AS object_type,
         e.object_id, e.start_time AS change_time,
         CASE e.event_class WHEN 46 THEN 'CREATE' WHEN 47 THEN 'DROP' WHEN 164 THEN 'ALTER' END
           AS operation,
         e.server_name, e.login_name, e.application_name
  FROM ev e
  JOIN source_databases d
    ON d.source_name = e.source_name AND d.database_id = e.database_id AND d.capture_enabled = 1
  LEFT JOIN cat o ON o.source_name = e.source_name AND o.object_id = e.object_id
  WHERE e.event_class IN (46, 47, 164) AND e.event_subclass = 0
    AND e.object_type_code IN (17993, 18004, 20038, 8272, 8277, 8278, 22868)
    AND (o.type IS NULL OR rtrim(o.type) <> 'S')),
delivered AS (
  SELECT a.source_name, a.event_seq, a.change_time, min(x.exported_at) AS exported_at
  FROM acc a JOIN export_events l ON l.event_seq = a.event_seq
  JOIN trace_exports x ON x.export_id = l.export_id
  GROUP BY a.source_name, a.event_seq, a.change_time),
next_poll AS (
  SELECT e.*, p.poll_id, p.polled_at, p.since, p.is_first_run
  FROM delivered e
  JOIN past_polls p ON p.source_name = e.source_name AND p.polled_at >= e.exported_at
  QUALIFY row_number() OVER (PARTITION BY e.source_name, e.event_seq
                             ORDER BY p.polled_at, p.poll_id) = 1)
SELECT n.source_name, n.event_seq, n.change_time, n.exported_at, n.poll_id, n.since AS watermark,
       min(q.polled_at) AS recovered_at
FROM next_poll n
LEFT JOIN past_polls q
  ON q.source_name = n.source_name
     AND (q.polled_at > n.polled_at OR (q.polled_at = n.polled_at AND q.poll_id > n.poll_id))
     AND (q.is_first_run OR n.change_time > q.since)
WHERE NOT n.is_first_run AND n.change_time <= n.since
GROUP BY ALL
