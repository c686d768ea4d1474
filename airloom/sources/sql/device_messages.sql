-- Each captured message, with the branch and device of its topic where it has them.
SELECT seq, origin, topic, make_timestamp(epoch_us(ts)) AS ts, payload, levels,
       CASE WHEN levels[1] = 'iot' AND levels[3] <> '' THEN levels[2] END AS branch,
       levels[3] AS device_id
FROM (SELECT *, string_split(topic, '/') AS levels FROM mqtt_messages)
