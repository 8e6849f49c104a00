SELECT * REPLACE (if(channel = 'SMS', 'sms', channel) AS channel, TIMESTAMP '2025-10-15 07:05:00' AS record_updated_at)
FROM contact_history
