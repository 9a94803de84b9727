SELECT run_id, dag_id, status, rows_loaded, COLUMNS('_time$')::VARCHAR
FROM load_runs
ORDER BY run_id DESC
LIMIT 20
