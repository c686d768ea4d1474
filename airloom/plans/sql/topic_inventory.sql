SELECT topic, kind, count(*) AS n_records, sum(n_rows - 1)::BIGINT AS n_copies,
       count(DISTINCT partition_no) AS n_partitions, count(value) AS n_numbers,
       coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM ${distinct_records}
GROUP BY ALL
