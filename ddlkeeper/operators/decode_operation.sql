-- Reference result of the decode_operation query, for checking the Spark job on DuckDB.
WITH ev AS (SELECT DISTINCT * FROM ddl_events)
SELECT event_seq, source_name, event_class,
       CASE event_class WHEN 46 THEN 'CREATE' WHEN 47 THEN 'DROP' WHEN 164 THEN 'ALTER' END AS operation
FROM ev
