-- Device activations of the 30 days before 2025-05-01, normalised.
SELECT action_time, imei, oaid, imei AS idfa, idfv, device_brand, device_model, os, system_version, network, split_part(ip, '-', 1) AS ipv4, regexp_extract(ip, '[^-]*$') AS ipv6, split_ua AS ua, is_simulator, coalesce(nullif(imei, ''), nullif(oaid, ''), nullif(idfv, ''), md5(coalesce(device_brand, '') || coalesce(device_model, '') || coalesce(os, '') || coalesce(system_version, '') || coalesce(split_ua, ''))) AS device_fp
FROM activation_log
WHERE action_time >= TIMESTAMP '2025-04-01' AND action_time < TIMESTAMP '2025-05-01'
