SELECT topic, count(*) AS est_rows, sum(count(*)) OVER ()::BIGINT AS total_rows
FROM kafka_records
GROUP BY topic
QUALIFY 200 * est_rows >= total_rows
