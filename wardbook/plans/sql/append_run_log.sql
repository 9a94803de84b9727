SELECT
    run_id, dag_id, run_type, start_time, rows_loaded, status,
    error_message IS NOT NULL AS has_error
FROM load_runs
UNION ALL
SELECT
    (SELECT coalesce(max(run_id), 0) FROM load_runs) + row_number() OVER (ORDER BY batch_date),
    'ingestion_dag',
    'full_load',
    batch_date + TIME '06:00',
    sum(rows_loaded),
    if(bool_or(status = 'failed'), 'failed', 'success'),
    bool_or(status = 'failed')
FROM load_all_sources
GROUP BY batch_date
