WITH split AS (
    SELECT seq, regexp_extract(line, '(?s)^([^,]*),([^,]*),(.*)', ['topic', 'ms', 'text']) AS part,
           len(string_split(line, ',')) AS n_fields
    FROM envelope_lines
), parsed AS (
    SELECT *, string_split(part.topic, '-') AS f,
           CASE WHEN regexp_full_match(part.text, ${number_pattern})
                THEN try_cast(regexp_replace(part.text, '\s', '', 'g') AS DOUBLE) END AS number
    FROM split
), checked AS (
    SELECT *, CASE WHEN coalesce(n_fields, 0) < 3 THEN 'fields'
                   WHEN NOT regexp_full_match(part.ms, '[0-9]{1,13}') THEN 'timestamp'
                   WHEN isfinite(number) IS NOT TRUE THEN 'value'
                   WHEN (f[3] <> '' AND f[4] <> '' AND f[5] <> '') IS NOT TRUE THEN 'topic'
              END AS error
    FROM parsed
)
SELECT seq, f[3] AS device_id, f[4] AS sensor, f[5] AS metric,
       make_timestamp(try(part.ms::BIGINT * 1000)) AS ts, number AS value, error
FROM checked WHERE error IS NULL
UNION ALL BY NAME
SELECT seq, error FROM checked WHERE error IS NOT NULL
