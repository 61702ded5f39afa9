-- Distinct users per IP in the 24 hours to as_of.
SELECT ip, CAST(COUNT(DISTINCT user_code) AS INTEGER) AS distinct_users_24h
FROM account_activity
WHERE ip IS NOT NULL AND event_time > TIMESTAMPTZ '2026-03-01 00:00:00+00' - INTERVAL 24 HOUR AND event_time <= TIMESTAMPTZ '2026-03-01 00:00:00+00'
GROUP BY ip
