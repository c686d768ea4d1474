SELECT topic, partition_no, offset_no + 1 AS first_missing,
       lead(offset_no) OVER log - 1 AS last_missing,
       lead(offset_no) OVER log - offset_no - 1 AS n_missing,
       ts AS before_ts, lead(ts) OVER log AS after_ts
FROM ${distinct_records}
WINDOW log AS (PARTITION BY topic, partition_no ORDER BY offset_no)
QUALIFY n_missing > 0
