SELECT city, rideable_type, count(*) AS n FROM raw_trips GROUP BY ALL
