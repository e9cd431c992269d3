-- Reference result of the exact_run_time_quantiles query, for checking the Spark job on DuckDB.
SELECT source_id, n_runs,
       CAST(min(time_use) FILTER (WHERE rn >= ceil(0.5 * n_runs)) AS DOUBLE) AS p50,
       CAST(min(time_use) FILTER (WHERE rn >= ceil(0.95 * n_runs)) AS DOUBLE) AS p95
FROM (SELECT source_id, time_use, row_number() OVER (PARTITION BY source_id ORDER BY time_use) AS rn,
             count(*) OVER (PARTITION BY source_id) AS n_runs
      FROM run_log)
GROUP BY source_id, n_runs
