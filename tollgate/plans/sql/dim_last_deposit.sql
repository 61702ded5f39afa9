-- Latest FIAT_DEPOSIT time per user up to as_of, in epoch milliseconds.
SELECT user_code, MAX(epoch_us(event_time) // 1000) AS last_deposit_ts
FROM account_activity
WHERE kind = 'FIAT_DEPOSIT' AND event_time <= TIMESTAMPTZ '2026-03-01 00:00:00+00'
GROUP BY user_code
