WITH contacts AS (
    SELECT DISTINCT campaign_cd, create_dttm::DATE AS contact_date, channel, task_id
    FROM contact_history
    WHERE create_dttm > TIMESTAMP '2025-10-08 07:05:00'
)
SELECT campaign_cd, contact_date, contacts.channel,
    count(DISTINCT contacts.task_id) AS communication_amount, count(answers.task_id) AS response_amount
FROM contacts LEFT JOIN contact_responses AS answers ON contacts.task_id = answers.task_id
GROUP BY ALL
