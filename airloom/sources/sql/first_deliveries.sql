SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts, make_timestamp(epoch_us(received_at)) AS received_at)
FROM kafka_deliveries
QUALIFY row_number() OVER (PARTITION BY topic, partition_no, offset_no ORDER BY received_at, delivery_id) = 1
