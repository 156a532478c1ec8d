-- Typed readings from the gateway messages whose payload is a JSON object with string device_id,
-- name and tag (device_id and name not empty), a finite numeric value and an integer timestamp.
WITH typed AS (
    SELECT *,
           CASE WHEN payload IS NOT NULL AND json_valid(payload) THEN json_type(payload) END AS root,
           CASE WHEN payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'
                THEN payload END AS obj
    FROM reading_messages
), fields AS (
    SELECT *,
           json_type(obj, '$.device_id') AS t_device, json_type(obj, '$.name') AS t_name,
           json_type(obj, '$.tag') AS t_tag, json_type(obj, '$.value') AS t_value,
           json_type(obj, '$.timestamp') AS t_ts
    FROM typed
)
SELECT msg_id, gateway, received_at,
       obj ->> '$.device_id' AS device_id, obj ->> '$.name' AS name, obj ->> '$.tag' AS tag,
       CAST(obj ->> '$.value' AS DOUBLE) AS value, CAST(obj ->> '$.timestamp' AS BIGINT) AS "timestamp"
FROM fields
WHERE obj IS NOT NULL
  AND t_device = 'VARCHAR' AND obj ->> '$.device_id' <> ''
  AND t_name = 'VARCHAR' AND obj ->> '$.name' <> ''
  AND t_tag = 'VARCHAR'
  AND t_value IN ('DOUBLE', 'UBIGINT', 'BIGINT') AND isfinite(CAST(obj ->> '$.value' AS DOUBLE))
  AND t_ts IN ('UBIGINT', 'BIGINT')
