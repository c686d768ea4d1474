SELECT seq, if(origin = 'local', 'remote', 'local') AS destination, topic, ts,
       hex(payload) AS payload_hex
FROM ${device_messages}
WHERE (origin = 'local' AND branch = 'sensors') OR (origin = 'remote' AND branch = 'actuators')
