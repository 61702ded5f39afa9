-- Distinct users withdrawing to each destination address in the 24 hours to as_of.
SELECT address AS destination_address, CAST(COUNT(DISTINCT user_code) AS INTEGER) AS fan_in_count
FROM account_activity
WHERE kind = 'WITHDRAWAL' AND address IS NOT NULL AND event_time > TIMESTAMPTZ '2026-03-01 00:00:00+00' - INTERVAL 24 HOUR AND event_time <= TIMESTAMPTZ '2026-03-01 00:00:00+00'
GROUP BY address
