-- Traded value per user in the 24 hours to as_of, each activity once.
SELECT user_code, SUM(amount) AS trade_vol_24h
FROM (SELECT DISTINCT activity_id, user_code, amount FROM account_activity
      WHERE kind = 'TRADE' AND amount IS NOT NULL AND event_time > TIMESTAMPTZ '2026-03-01 00:00:00+00' - INTERVAL 24 HOUR AND event_time <= TIMESTAMPTZ '2026-03-01 00:00:00+00')
GROUP BY user_code
