-- Role creations of the 30 days before 2025-05-01.
SELECT uid, role_id, server_id, action_time
FROM role_creation_log
WHERE uid IS NOT NULL AND action_id = 2
  AND action_time >= TIMESTAMP '2025-04-01' AND action_time < TIMESTAMP '2025-05-01'
