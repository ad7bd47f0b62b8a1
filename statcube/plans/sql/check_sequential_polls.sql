SELECT poll_id, feed_url, polled_at,
    lag(polled_at) OVER (PARTITION BY feed_url ORDER BY polled_at, poll_id) AS previous_polled_at
FROM feed_polls
QUALIFY polled_at <> previous_polled_at + INTERVAL 12 HOUR
