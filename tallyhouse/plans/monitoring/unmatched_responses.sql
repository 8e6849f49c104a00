SELECT create_dttm::DATE AS response_date, channel,
    count(*) - count(task_id) AS n_without_task, count(task_id) AS n_unknown_task, count(DISTINCT task_id) AS unknown_tasks
FROM contact_responses AS answers
WHERE NOT EXISTS (SELECT 1 FROM contact_history AS contacts WHERE contacts.task_id = answers.task_id)
GROUP BY ALL
