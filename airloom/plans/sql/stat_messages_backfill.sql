SELECT * FROM ${window_stats_job}
