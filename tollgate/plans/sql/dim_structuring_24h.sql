-- Withdrawals per user in the 24 hours to as_of with 9000 <= amount < 10000, each activity once.
SELECT user_code, CAST(COUNT(*) AS INTEGER) AS structuring_count
FROM (SELECT DISTINCT activity_id, user_code FROM account_activity
      WHERE kind = 'WITHDRAWAL' AND amount >= 9000 AND amount < 10000 AND event_time > TIMESTAMPTZ '2026-03-01 00:00:00+00' - INTERVAL 24 HOUR AND event_time <= TIMESTAMPTZ '2026-03-01 00:00:00+00')
GROUP BY user_code
