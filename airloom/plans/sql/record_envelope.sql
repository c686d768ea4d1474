SELECT topic, partition_no, offset_no,
       topic || ',' || floor(epoch_us(ts) / 1000)::BIGINT || ',' || try(decode(payload)) AS line
FROM ${distinct_records}
