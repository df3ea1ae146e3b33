-- Distinct raw login IPs split at the first and last dash.
SELECT ip, split_part(ip, '-', 1) AS ipv4, regexp_extract(ip, '[^-]*$') AS ipv6
FROM (SELECT DISTINCT ip FROM login_log WHERE ip IS NOT NULL)
