-- The valid messages, with their fields and the time of sending in epoch milliseconds.
SELECT * EXCLUDE (sent_at, sent, misfits), epoch_ms(date_trunc('millisecond', sent_at)) AS sent_ms
FROM {{message_fields}}
WHERE misfits = 0
