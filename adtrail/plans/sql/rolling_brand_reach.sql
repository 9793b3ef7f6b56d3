, showings AS (
    SELECT DISTINCT brand_id, device_id, CAST(event_created_at AS DATE) AS day FROM impression_candidates
    WHERE brand_id IS NOT NULL AND device_id IS NOT NULL AND event_created_at IS NOT NULL
),
brand_days AS (
    SELECT brand_id, CAST(unnest(generate_series(min(day), (SELECT max(day) FROM showings), INTERVAL 1 DAY)) AS DATE) AS day
    FROM showings GROUP BY brand_id
)
SELECT b.brand_id, b.day,
       count(DISTINCT s.device_id) FILTER (WHERE s.day = b.day) AS devices_1_day,
       count(DISTINCT s.device_id) FILTER (WHERE s.day > b.day - 7) AS devices_7_days,
       count(DISTINCT s.device_id) AS devices_28_days
FROM brand_days b JOIN showings s ON s.brand_id = b.brand_id AND s.day <= b.day AND s.day > b.day - 28
GROUP BY b.brand_id, b.day
