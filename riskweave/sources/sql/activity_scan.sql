-- Activity events of the 30 days before 2025-05-01.
SELECT uid, action_id AS event, action_time
FROM ingame_event_log
WHERE uid IS NOT NULL AND action_id = 4
  AND action_time >= TIMESTAMP '2025-04-01' AND action_time < TIMESTAMP '2025-05-01'
