-- Allow and deny flags of every account in the registration and login logs.
WITH k AS (SELECT DISTINCT type, list_type, key
           FROM (SELECT type, list_type, CASE WHEN value IS NULL OR NOT json_valid(value) OR json_type(value) <> 'OBJECT' THEN NULL
            WHEN type = 'uid' THEN CASE WHEN json_type(value, '$.uid') IS NULL OR json_type(value, '$.uid') = 'NULL' THEN ''
                                       WHEN json_type(value, '$.uid') = 'VARCHAR' THEN json_extract_string(value, '$.uid')
                                       ELSE json_extract(value, '$.uid')::VARCHAR END
            WHEN type = 'ip' THEN CASE WHEN json_type(value, '$.ip') IS NULL OR json_type(value, '$.ip') = 'NULL' THEN ''
                                      WHEN json_type(value, '$.ip') = 'VARCHAR' THEN json_extract_string(value, '$.ip')
                                      ELSE json_extract(value, '$.ip')::VARCHAR END
            WHEN type = 'device' THEN coalesce(
                nullif(regexp_replace(coalesce(json_extract_string(value, '$.imei'), ''), '^\s+|\s+$', '', 'g'), ''),
                nullif(regexp_replace(coalesce(json_extract_string(value, '$.oaid'), ''), '^\s+|\s+$', '', 'g'), ''),
                nullif(regexp_replace(coalesce(json_extract_string(value, '$.idfv'), ''), '^\s+|\s+$', '', 'g'), ''),
                md5(coalesce(json_extract_string(value, '$.device_brand'), '') || coalesce(json_extract_string(value, '$.device_model'), '')
                    || coalesce(json_extract_string(value, '$.os'), '') || coalesce(json_extract_string(value, '$.system_version'), '')
                    || coalesce(json_extract_string(value, '$.split_ua'), '')))
       END AS key FROM blocklist)
           WHERE key IS NOT NULL AND key <> '' AND list_type IN ('whitelist', 'blacklist')),
u AS (SELECT uid FROM registration_log WHERE uid IS NOT NULL UNION SELECT uid FROM login_log WHERE uid IS NOT NULL)
SELECT u.uid,
       EXISTS (SELECT 1 FROM k WHERE k.type = 'uid' AND k.list_type = 'whitelist' AND k.key = u.uid) AS is_whitelisted,
       EXISTS (SELECT 1 FROM k WHERE k.type = 'uid' AND k.list_type = 'blacklist' AND k.key = u.uid) AS is_blacklisted
FROM u
