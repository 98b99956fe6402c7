WITH week AS (
    SELECT unnest(['NY', 'JC']) AS city, (slot // 24 + 1)::INTEGER AS weekday, (slot % 24)::INTEGER AS hour
    FROM range(7 * 24) slots(slot)
),
counts AS (
    SELECT week.*, count(*) FILTER (rider = 'member') AS member_rides,
        count(*) FILTER (rider = 'casual') AS casual_rides
    FROM week
    LEFT JOIN current_rows r ON r.city = week.city AND isodow(start_time) = weekday AND hour(start_time) = hour
    GROUP BY ALL
)
SELECT *,
    member_rides / nullif(sum(member_rides) OVER (PARTITION BY city), 0) AS member_share,
    casual_rides / nullif(sum(casual_rides) OVER (PARTITION BY city), 0) AS casual_share
FROM counts
