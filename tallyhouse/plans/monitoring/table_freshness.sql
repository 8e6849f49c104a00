WITH latest AS (
    SELECT 'contact_history' AS name_of_table, max(record_updated_at) AS last_updated,
        max(record_created_at) AS last_created, max(create_dttm) AS max_business_date
    FROM contact_history
    UNION ALL
    SELECT 'contact_responses', max(record_updated_at), max(record_created_at), max(create_dttm) FROM contact_responses
    UNION ALL
    SELECT 'task_runs', max(end_dttm), max(queued_dttm), NULL FROM task_runs
)
SELECT *,
    't-' || trunc((epoch_us(TIMESTAMP '2025-10-15 07:05:00') - epoch_us(max_business_date)) / 86400e6)::BIGINT AS lag_label
FROM latest
