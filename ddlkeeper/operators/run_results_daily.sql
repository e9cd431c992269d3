-- Reference result of the run_results_daily query, for checking the Spark job on DuckDB.
SELECT CAST(run_time AS DATE) AS run_date, count(*) AS n_runs,
       count(*) FILTER (WHERE is_success IS NOT TRUE) AS n_failed,
       count(*) FILTER (WHERE source_name NOT IN (SELECT source_name FROM source_settings)) AS n_unknown,
       CAST(coalesce(sum(update_count), 0) AS BIGINT) AS total_updates
FROM (SELECT DISTINCT * FROM run_results) GROUP BY 1
