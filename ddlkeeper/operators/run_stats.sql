-- Reference result of the run_stats query, for checking the Spark job on DuckDB.
SELECT source_id, count(*) AS n_runs, count(*) FILTER (WHERE is_success) AS n_success,
       count(*) FILTER (WHERE is_success IS NOT TRUE) AS n_failed,
       CAST(sum(time_use) AS BIGINT) AS total_time_use,
       CAST(sum(time_use) AS DOUBLE) / count(*) AS avg_time_use,
       min(update_time) AS first_update, max(update_time) AS last_update,
       arg_max(is_success, id) AS last_is_success
FROM run_log GROUP BY source_id
