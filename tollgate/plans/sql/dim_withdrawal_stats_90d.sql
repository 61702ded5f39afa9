-- Mean and sample deviation of each user's withdrawal amounts in the 90 days to as_of, each activity once.
SELECT user_code, AVG(amount) AS avg_amount, STDDEV_SAMP(amount) AS stddev_amount
FROM (SELECT DISTINCT activity_id, user_code, amount FROM account_activity
      WHERE kind = 'WITHDRAWAL' AND amount IS NOT NULL AND event_time > TIMESTAMPTZ '2026-03-01 00:00:00+00' - INTERVAL 90 DAY AND event_time <= TIMESTAMPTZ '2026-03-01 00:00:00+00')
GROUP BY user_code
