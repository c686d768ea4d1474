-- Each broker record once, with its topic's fields and kind, and its payload's number if it is one.
WITH split AS (
    SELECT topic, partition_no, offset_no, make_timestamp(epoch_us(ts)) AS ts, payload,
           count(*) AS n_rows, string_split(topic, '-') AS f, try(decode(payload)) AS text
    FROM kafka_records
    GROUP BY topic, partition_no, offset_no, kafka_records.ts, payload
), parsed AS (
    SELECT *, CASE WHEN regexp_full_match(text, ${number_pattern})
                   THEN try_cast(regexp_replace(text, '\s', '', 'g') AS DOUBLE) END AS number
    FROM split
)
SELECT topic, partition_no, offset_no, ts, payload, n_rows,
       f[3] AS device_id, upper(f[4]) AS sensor, f[5] AS metric,
       CASE WHEN isfinite(number) THEN number END AS value,
       CASE WHEN f[1] = 'iot' AND f[2] = 'sensors' AND f[3] <> '' AND f[4] <> '' AND f[5] <> ''
            THEN if(f[4] IN ('analytics', 'BH1750_avg', 'co2_threshold'), 'output', 'series')
            WHEN starts_with(topic, 'iot-actuators-') THEN 'actuator'
            ELSE 'other' END AS kind
FROM parsed
