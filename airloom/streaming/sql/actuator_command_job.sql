SELECT seq, device_id, ts, if(payload = 'yes'::BLOB, 'blink', 'off') AS command
FROM ${device_messages}
WHERE origin = 'local' AND branch = 'actuators'
