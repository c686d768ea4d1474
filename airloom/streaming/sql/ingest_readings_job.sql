SELECT *, ts::DATE AS reading_date FROM ${broker_readings}
