WITH split AS (
    SELECT *, string_split(topic, '-') AS f, try(decode(payload)) AS text FROM ${first_deliveries}
)
SELECT delivery_id, received_at, topic, ts, f[3] AS device_id, upper(f[4]) AS sensor, f[5] AS metric,
       try_cast(regexp_replace(text, '\s', '', 'g') AS DOUBLE) AS value
FROM split
WHERE regexp_full_match(text, ${number_pattern}) AND isfinite(value)
  AND f[1] = 'iot' AND f[2] = 'sensors' AND f[3] <> '' AND f[5] <> ''
  AND f[4] NOT IN ('', 'analytics', 'BH1750_avg', 'co2_threshold')
