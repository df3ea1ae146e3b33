-- Login behaviour, roles and servers per account, 30 days before 2025-05-01.
WITH
rl AS (
  SELECT uid, game_reg_time AS t, 0 AS is_login,
         coalesce(nullif(imei, ''), nullif(oaid, ''), nullif(idfv, ''),
                  md5(coalesce(device_brand, '') || coalesce(device_model, '') || coalesce(os, '')
                      || coalesce(system_version, '') || coalesce(split_ua, ''))) AS device_fp,
         split_part(ip, '-', 1) AS ipv4, device_brand, device_model, is_simulator
  FROM registration_log
  WHERE uid IS NOT NULL AND game_reg_time >= TIMESTAMP '2025-04-01' AND game_reg_time < TIMESTAMP '2025-05-01'
  UNION ALL
  SELECT uid, login_time, 1,
         coalesce(nullif(imei, ''), nullif(oaid, ''), nullif(idfv, ''),
                  md5(coalesce(device_brand, '') || coalesce(device_model, '') || coalesce(os, '')
                      || coalesce(system_version, '') || coalesce(split_ua, ''))),
         split_part(ip, '-', 1), device_brand, device_model, is_simulator
  FROM login_log
  WHERE uid IS NOT NULL AND login_time >= TIMESTAMP '2025-04-01' AND login_time < TIMESTAMP '2025-05-01'
),
dev AS (
  SELECT uid,
         count(DISTINCT device_fp)::DOUBLE AS distinct_device_count,
         count(DISTINCT ipv4)::DOUBLE
           / greatest(floor(date_diff('microsecond', min(t), max(t)) / 86400000000.0), 1) AS distinct_ip_count_daily,
         coalesce(avg(is_simulator), 0)::DOUBLE AS is_simulator_ratio,
         count(DISTINCT device_brand)::DOUBLE AS device_brand_count,
         count(DISTINCT device_model)::DOUBLE AS device_model_count,
         min(t) FILTER (WHERE is_login = 0) AS reg_first
  FROM rl GROUP BY uid
),
lg AS (
  SELECT uid, count(*) AS n, min(t) AS first_t, max(t) AS last_t,
         count(*) FILTER (WHERE hour(t) < 6) AS night
  FROM rl WHERE is_login = 1 GROUP BY uid
),
hours AS (
  SELECT uid, hour(t) AS h, count(*) AS c FROM rl WHERE is_login = 1 GROUP BY uid, hour(t)
),
ent AS (
  SELECT h.uid, -sum((h.c::DOUBLE / lg.n) * ln(h.c::DOUBLE / lg.n)) AS e
  FROM hours h JOIN lg USING (uid) GROUP BY h.uid
),
roles AS (
  SELECT uid, count(DISTINCT role_id)::DOUBLE AS role_count, count(DISTINCT server_id)::DOUBLE AS server_count
  FROM role_creation_log
  WHERE uid IS NOT NULL AND action_id = 2
    AND action_time >= TIMESTAMP '2025-04-01' AND action_time < TIMESTAMP '2025-05-01'
  GROUP BY uid
),
acts AS (
  SELECT uid, count(*) AS a FROM ingame_event_log
  WHERE uid IS NOT NULL AND action_id = 4
    AND action_time >= TIMESTAMP '2025-04-01' AND action_time < TIMESTAMP '2025-05-01'
  GROUP BY uid
),
pay AS (
  SELECT uid, order_status_id AS status, coalesce(pay_money::DOUBLE, 0.0) AS money, pay_time AS t
  FROM payment_log
  WHERE uid IS NOT NULL AND test_order = 0 AND order_status_id IN (11, 1)
    AND pay_time >= TIMESTAMP '2025-04-01' AND pay_time < TIMESTAMP '2025-05-01'
),
pagg AS (
  SELECT uid, status, count(*) AS n, sum(money) AS total,
         greatest(floor(date_diff('microsecond', min(t), max(t)) / 86400000000.0), 1) AS d, min(t) AS first_t
  FROM pay GROUP BY uid, status
),
pf AS (
  SELECT p.uid, p.status,
         p.total / p.d AS total_daily, p.total / p.n AS avg_pay, p.n / p.d AS freq,
         CASE WHEN dev.reg_first IS NULL THEN 0.0
              ELSE greatest(date_diff('microsecond', dev.reg_first, p.first_t) / 1e6, 0.0) END AS since_reg,
         CASE WHEN coalesce(acts.a, 0) > 0 THEN p.total / acts.a ELSE 0.0 END AS per_act,
         CASE WHEN coalesce(acts.a, 0) > 0 THEN p.n / acts.a ELSE 0.0 END AS cnt_per_act
  FROM pagg p LEFT JOIN dev USING (uid) LEFT JOIN acts USING (uid)
),
alle AS (
  SELECT uid, ts AS t, device_fp, ip4 FROM (
    SELECT uid, game_reg_time AS ts,
           coalesce(nullif(imei, ''), nullif(oaid, ''), nullif(idfv, ''),
                    md5(coalesce(device_brand, '') || coalesce(device_model, '') || coalesce(os, '')
                        || coalesce(system_version, '') || coalesce(split_ua, ''))) AS device_fp,
           split_part(ip, '-', 1) AS ip4
    FROM registration_log WHERE uid IS NOT NULL
    UNION ALL
    SELECT uid, login_time,
           coalesce(nullif(imei, ''), nullif(oaid, ''), nullif(idfv, ''),
                    md5(coalesce(device_brand, '') || coalesce(device_model, '') || coalesce(os, '')
                        || coalesce(system_version, '') || coalesce(split_ua, ''))),
           split_part(ip, '-', 1)
    FROM login_log WHERE uid IS NOT NULL) x
  WHERE ts >= TIMESTAMP '2025-04-01' AND ts < TIMESTAMP '2025-05-01'
),
dev_n AS (SELECT device_fp, count(DISTINCT uid) AS n FROM alle GROUP BY device_fp),
ip_n AS (SELECT ip4, count(DISTINCT uid) AS n FROM alle WHERE ip4 IS NOT NULL AND ip4 <> '' GROUP BY ip4),
xd AS (
  SELECT e.uid, max(coalesce(dev_n.n, 1)) AS apd
  FROM (SELECT DISTINCT uid, device_fp FROM alle WHERE uid <> '') e LEFT JOIN dev_n USING (device_fp)
  GROUP BY e.uid
),
xi AS (
  SELECT e.uid, max(coalesce(ip_n.n, 1)) AS api
  FROM (SELECT DISTINCT uid, ip4 FROM alle WHERE uid <> '' AND ip4 IS NOT NULL AND ip4 <> '') e
  LEFT JOIN ip_n USING (ip4)
  GROUP BY e.uid
),
xa AS (
  SELECT coalesce(xd.uid, xi.uid) AS uid, coalesce(apd, 1)::DOUBLE AS apd, coalesce(api, 1)::DOUBLE AS api
  FROM xd FULL OUTER JOIN xi ON xd.uid = xi.uid
),
ids AS (
  SELECT uid FROM rl UNION SELECT uid FROM roles UNION SELECT uid FROM pay UNION SELECT uid FROM xa
)
SELECT ids.uid,
  CASE WHEN dev.reg_first IS NULL OR lg.first_t IS NULL THEN 0.0
       ELSE greatest(date_diff('microsecond', dev.reg_first, lg.first_t) / 1e6, 0.0) END
    AS register_to_first_login_seconds,
  coalesce(lg.n / greatest(floor(date_diff('microsecond', lg.first_t, lg.last_t) / 86400000000.0), 1), 0.0)
    AS login_frequency_daily,
  coalesce(ent.e, 0.0) AS login_hour_entropy,
  coalesce(roles.role_count, 0.0) AS role_count,
  coalesce(roles.server_count, 0.0) AS server_count,
  coalesce(lg.night::DOUBLE / lg.n, 0.0) AS night_activity_ratio
FROM (SELECT uid FROM rl UNION SELECT uid FROM roles) ids
LEFT JOIN dev USING (uid) LEFT JOIN lg USING (uid) LEFT JOIN ent USING (uid) LEFT JOIN roles USING (uid)
