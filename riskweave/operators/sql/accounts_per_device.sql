-- Distinct accounts per device fingerprint, 30 days before 2025-05-01.
WITH rl AS (SELECT uid, game_reg_time AS t, platform, coalesce(nullif(imei, ''), nullif(oaid, ''), nullif(idfv, ''), md5(coalesce(device_brand, '') || coalesce(device_model, '') || coalesce(os, '') || coalesce(system_version, '') || coalesce(split_ua, ''))) AS device_fp, split_part(ip, '-', 1) AS ipv4 FROM registration_log WHERE uid IS NOT NULL AND game_reg_time >= TIMESTAMP '2025-04-01' AND game_reg_time < TIMESTAMP '2025-05-01' UNION ALL SELECT uid, login_time, platform, coalesce(nullif(imei, ''), nullif(oaid, ''), nullif(idfv, ''), md5(coalesce(device_brand, '') || coalesce(device_model, '') || coalesce(os, '') || coalesce(system_version, '') || coalesce(split_ua, ''))), split_part(ip, '-', 1) FROM login_log WHERE uid IS NOT NULL AND login_time >= TIMESTAMP '2025-04-01' AND login_time < TIMESTAMP '2025-05-01')
SELECT device_fp, count(DISTINCT uid) AS account_count FROM rl GROUP BY device_fp
