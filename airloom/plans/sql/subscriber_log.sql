SELECT seq, ts, topic, try(decode(payload)) AS text
FROM ${device_messages}
WHERE origin = 'remote' AND levels[1:2] = ['iot', 'sensors']
