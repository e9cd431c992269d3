-- Reference result of the decode_object_type query, for checking the Spark job on DuckDB.
WITH ev AS (SELECT DISTINCT * FROM ddl_events)
SELECT event_seq, source_name, object_type_code,
       CASE object_type_code WHEN 17993 THEN 'IF' WHEN 18004 THEN 'TF' WHEN 20038 THEN 'FN'
            WHEN 8272 THEN 'P' WHEN 8277 THEN 'U' WHEN 8278 THEN 'V' WHEN 22868 THEN 'TT' END
         AS object_type
FROM ev
