SELECT client_id, seq, topic, count(DISTINCT topic_filter) AS n_filters
FROM mqtt_messages JOIN mqtt_subscriptions ON broker = origin
WHERE if(ends_with(topic_filter, '/#'), starts_with(topic || '/', topic_filter[:-2]), topic = topic_filter)
GROUP BY ALL
