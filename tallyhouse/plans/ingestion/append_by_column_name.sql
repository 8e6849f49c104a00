SELECT 'contact' AS origin, task_id, campaign_cd, channel, create_dttm FROM contact_history
UNION ALL
SELECT 'response', task_id, NULL, channel, create_dttm FROM contact_responses
