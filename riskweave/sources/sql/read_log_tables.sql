-- Rows per input table.
SELECT 'activation_log' AS "table", count(*) AS row_count FROM activation_log
UNION ALL SELECT 'registration_log', count(*) FROM registration_log
UNION ALL SELECT 'login_log', count(*) FROM login_log
UNION ALL SELECT 'role_creation_log', count(*) FROM role_creation_log
UNION ALL SELECT 'ingame_event_log', count(*) FROM ingame_event_log
UNION ALL SELECT 'payment_log', count(*) FROM payment_log
UNION ALL SELECT 'blocklist', count(*) FROM blocklist
