-- Distinct users per device in the 24 hours to as_of.
SELECT device_id, CAST(COUNT(DISTINCT user_code) AS INTEGER) AS user_count
FROM account_activity
WHERE device_id IS NOT NULL AND event_time > TIMESTAMPTZ '2026-03-01 00:00:00+00' - INTERVAL 24 HOUR AND event_time <= TIMESTAMPTZ '2026-03-01 00:00:00+00'
GROUP BY device_id
