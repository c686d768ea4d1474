SELECT seq, CASE WHEN error IS NULL THEN array_to_string(levels, '-') END AS kafka_topic, ts,
       hex(payload) AS payload_hex, error
FROM (
    SELECT *, CASE WHEN len(levels) <> 5 OR list_contains(levels, '') THEN 'levels'
                   WHEN NOT regexp_full_match(array_to_string(levels, ''), '[A-Za-z0-9._]*')
                   THEN 'characters' END AS error
    FROM ${device_messages}
    WHERE origin = 'remote' AND branch = 'sensors'
)
