-- The 100 accounts sharing a device with the most accounts, 30 days before 2025-05-01.
WITH rl AS (SELECT uid, game_reg_time AS t, platform, coalesce(nullif(imei, ''), nullif(oaid, ''), nullif(idfv, ''), md5(coalesce(device_brand, '') || coalesce(device_model, '') || coalesce(os, '') || coalesce(system_version, '') || coalesce(split_ua, ''))) AS device_fp, split_part(ip, '-', 1) AS ipv4 FROM registration_log WHERE uid IS NOT NULL AND game_reg_time >= TIMESTAMP '2025-04-01' AND game_reg_time < TIMESTAMP '2025-05-01' UNION ALL SELECT uid, login_time, platform, coalesce(nullif(imei, ''), nullif(oaid, ''), nullif(idfv, ''), md5(coalesce(device_brand, '') || coalesce(device_model, '') || coalesce(os, '') || coalesce(system_version, '') || coalesce(split_ua, ''))), split_part(ip, '-', 1) FROM login_log WHERE uid IS NOT NULL AND login_time >= TIMESTAMP '2025-04-01' AND login_time < TIMESTAMP '2025-05-01'),
dev_n AS (SELECT device_fp, count(DISTINCT uid) AS n FROM rl GROUP BY device_fp),
xd AS (SELECT e.uid, max(coalesce(dev_n.n, 1)) AS apd
       FROM (SELECT DISTINCT uid, device_fp FROM rl WHERE uid <> '') e LEFT JOIN dev_n USING (device_fp) GROUP BY e.uid)
SELECT CAST(row_number() OVER (ORDER BY apd DESC, uid COLLATE "C") AS INTEGER) AS rank, uid,
       apd::BIGINT AS accounts_per_device
FROM xd ORDER BY rank LIMIT 100
