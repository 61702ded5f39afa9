-- Share of each IP's users in the 24 hours to as_of whose account is under 60 days old.
WITH pairs AS (
  SELECT DISTINCT ip, user_code FROM account_activity WHERE ip IS NOT NULL AND event_time > TIMESTAMPTZ '2026-03-01 00:00:00+00' - INTERVAL 24 HOUR AND event_time <= TIMESTAMPTZ '2026-03-01 00:00:00+00'
)
SELECT p.ip,
       AVG(CASE WHEN u.create_at > epoch_ms(TIMESTAMPTZ '2026-03-01 00:00:00+00') - CAST(60 AS BIGINT) * 86400000 THEN 1.0 ELSE 0.0 END)
         AS cluster_newness_ratio
FROM pairs p LEFT JOIN user_profiles u ON p.user_code = u.user_code
GROUP BY p.ip
