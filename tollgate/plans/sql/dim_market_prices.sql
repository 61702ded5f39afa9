-- Mean traded unit price per symbol in the 24 hours to as_of, each activity once.
SELECT symbol, AVG(price) AS avg_price
FROM (SELECT DISTINCT activity_id, symbol, price FROM account_activity
      WHERE kind = 'TRADE' AND price IS NOT NULL AND symbol IS NOT NULL AND event_time > TIMESTAMPTZ '2026-03-01 00:00:00+00' - INTERVAL 24 HOUR AND event_time <= TIMESTAMPTZ '2026-03-01 00:00:00+00')
GROUP BY symbol
