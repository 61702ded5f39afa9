-- Latest LOGIN time per user up to as_of, in epoch milliseconds.
SELECT user_code, MAX(epoch_us(event_time) // 1000) AS last_login_ts
FROM account_activity
WHERE kind = 'LOGIN' AND event_time <= TIMESTAMPTZ '2026-03-01 00:00:00+00'
GROUP BY user_code
