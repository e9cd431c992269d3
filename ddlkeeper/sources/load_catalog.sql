-- Reference result of the load_catalog query, for checking the Spark job on DuckDB.
SELECT source_name, 'source_databases' AS relation, count(*) AS row_count
FROM (SELECT DISTINCT * FROM source_databases) GROUP BY source_name
UNION ALL
SELECT source_name, 'catalog_objects' AS relation, count(*) AS row_count
FROM (SELECT DISTINCT * FROM catalog_objects) GROUP BY source_name
UNION ALL
SELECT source_name, 'table_types' AS relation, count(*) AS row_count
FROM (SELECT DISTINCT * FROM table_types) GROUP BY source_name
UNION ALL
SELECT source_name, 'object_texts' AS relation, count(*) AS row_count
FROM (SELECT DISTINCT * FROM object_texts) GROUP BY source_name
UNION ALL
SELECT source_name, 'type_names' AS relation, count(*) AS row_count
FROM (SELECT DISTINCT * FROM type_names) GROUP BY source_name
UNION ALL
SELECT source_name, 'table_columns' AS relation, count(*) AS row_count
FROM (SELECT DISTINCT * FROM table_columns) GROUP BY source_name
UNION ALL
SELECT source_name, 'index_defs' AS relation, count(*) AS row_count
FROM (SELECT DISTINCT * FROM index_defs) GROUP BY source_name
UNION ALL
SELECT source_name, 'index_keys' AS relation, count(*) AS row_count
FROM (SELECT DISTINCT * FROM index_keys) GROUP BY source_name
