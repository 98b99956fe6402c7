SELECT city, strftime(start_time, '%Y%m') AS yyyymm, rider AS member_casual, count(*) AS rides,
    quantile_cont(duration_s, 0.5) AS p50_s, quantile_cont(duration_s, 0.9) AS p90_s,
    quantile_cont(duration_s, 0.99) AS p99_s, max(duration_s) AS max_s
FROM rides
GROUP BY ALL
