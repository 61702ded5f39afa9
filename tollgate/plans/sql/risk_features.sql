-- The 43-column feature row of every INSERT or UPDATE image of the distinct feed messages, as of 2026-03-01.
WITH msgs AS (
  SELECT DISTINCT topic_partition, msg_offset, broker_ts, value FROM withdraw_messages
  WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.data') = 'ARRAY'
),
images AS (
  SELECT m.topic_partition, m.msg_offset, CAST(p.pos AS INTEGER) AS pos,
         json_extract_string(m.value, '$.type') AS op,
         json_extract(m.value, '$.data[' || p.pos || ']') AS r
  FROM msgs m, LATERAL (SELECT unnest(range(CAST(json_array_length(m.value, '$.data') AS BIGINT))) AS pos) p
),
typed AS (
  SELECT topic_partition, msg_offset, pos, op,
    CASE WHEN json_type(r, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(r, '$.id') AS BIGINT)
         WHEN json_type(r, '$.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(r, '$.id'), '[+-]?[0-9]+')
           THEN TRY_CAST(json_extract_string(r, '$.id') AS BIGINT) END AS id,
    CASE WHEN json_type(r, '$.code') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(r, '$.code') AS BIGINT)
         WHEN json_type(r, '$.code') = 'VARCHAR' AND regexp_full_match(json_extract_string(r, '$.code'), '[+-]?[0-9]+')
           THEN TRY_CAST(json_extract_string(r, '$.code') AS BIGINT) END AS code,
    CASE WHEN json_type(r, '$.user_code') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(r, '$.user_code') AS BIGINT)
         WHEN json_type(r, '$.user_code') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(r, '$.user_code'), '[+-]?[0-9]+')
           THEN TRY_CAST(json_extract_string(r, '$.user_code') AS BIGINT) END AS user_code,
    CASE WHEN json_type(r, '$.create_at') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(r, '$.create_at') AS BIGINT)
         WHEN json_type(r, '$.create_at') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(r, '$.create_at'), '[+-]?[0-9]+')
           THEN TRY_CAST(json_extract_string(r, '$.create_at') AS BIGINT) END AS create_at,
    CASE WHEN json_type(r, '$.withdraw_amount') = 'VARCHAR' THEN json_extract_string(r, '$.withdraw_amount')
         WHEN json_type(r, '$.withdraw_amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           THEN CAST(json_extract(r, '$.withdraw_amount') AS VARCHAR) END AS withdraw_amount,
    CASE WHEN json_type(r, '$.address') = 'VARCHAR' THEN json_extract_string(r, '$.address') END AS address,
    CASE WHEN json_type(r, '$.withdraw_currency') = 'VARCHAR' THEN json_extract_string(r, '$.withdraw_currency')
      END AS withdraw_currency,
    CASE WHEN json_type(r, '$.exchange_rate') = 'VARCHAR' THEN json_extract_string(r, '$.exchange_rate')
         WHEN json_type(r, '$.exchange_rate') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           THEN CAST(json_extract(r, '$.exchange_rate') AS VARCHAR) END AS exchange_rate,
    CASE WHEN json_type(r, '$.chain') = 'VARCHAR' THEN json_extract_string(r, '$.chain') END AS chain
  FROM images WHERE json_type(r) = 'OBJECT'
),
w AS (
  SELECT t.*, TRY_CAST(t.withdraw_amount AS DOUBLE) AS amt, p.create_at AS profile_create_at, p.total_balance_sum
  FROM typed t JOIN user_profiles p ON t.user_code = p.user_code
  WHERE t.op IN ('INSERT', 'UPDATE')
),
win AS (
  SELECT * FROM account_activity
  WHERE event_time > TIMESTAMPTZ '2026-03-01 00:00:00+00' - INTERVAL 24 HOUR
    AND event_time <= TIMESTAMPTZ '2026-03-01 00:00:00+00'
),
fan_in AS (SELECT address, COUNT(DISTINCT user_code) AS n FROM win
           WHERE kind = 'WITHDRAWAL' AND address IS NOT NULL GROUP BY address),
fan_out AS (SELECT address, COUNT(DISTINCT user_code) AS n FROM win
            WHERE kind = 'CRYPTO_DEPOSIT' AND address IS NOT NULL GROUP BY address),
ip_pairs AS (SELECT DISTINCT ip, user_code FROM win WHERE ip IS NOT NULL),
ip_stats AS (
  SELECT q.ip, COUNT(*) AS users,
         AVG(CASE WHEN u.create_at > epoch_ms(TIMESTAMPTZ '2026-03-01 00:00:00+00') - CAST(60 AS BIGINT) * 86400000
                  THEN 1.0 ELSE 0.0 END) AS newness
  FROM ip_pairs q LEFT JOIN user_profiles u ON q.user_code = u.user_code GROUP BY q.ip
),
dev AS (SELECT device_id, COUNT(DISTINCT user_code) AS n FROM win WHERE device_id IS NOT NULL GROUP BY device_id),
structuring AS (
  SELECT user_code, COUNT(*) AS n FROM (SELECT DISTINCT activity_id, user_code FROM win
    WHERE kind = 'WITHDRAWAL' AND amount >= 9000 AND amount < 10000) GROUP BY user_code
),
trade AS (
  SELECT user_code, SUM(amount) AS vol FROM (SELECT DISTINCT activity_id, user_code, amount FROM win
    WHERE kind = 'TRADE' AND amount IS NOT NULL) GROUP BY user_code
),
stats AS (
  SELECT user_code, AVG(amount) AS avg_amount, STDDEV_SAMP(amount) AS sd FROM (
    SELECT DISTINCT activity_id, user_code, amount FROM account_activity
    WHERE kind = 'WITHDRAWAL' AND amount IS NOT NULL
      AND event_time > TIMESTAMPTZ '2026-03-01 00:00:00+00' - INTERVAL 90 DAY
      AND event_time <= TIMESTAMPTZ '2026-03-01 00:00:00+00') GROUP BY user_code
),
latest AS (
  SELECT user_code,
         MAX(CASE WHEN kind = 'FIAT_DEPOSIT' THEN epoch_us(event_time) // 1000 END) AS fiat,
         MAX(CASE WHEN kind = 'CRYPTO_DEPOSIT' THEN epoch_us(event_time) // 1000 END) AS crypto,
         MAX(CASE WHEN kind = 'LOGIN' THEN epoch_us(event_time) // 1000 END) AS login
  FROM account_activity WHERE event_time <= TIMESTAMPTZ '2026-03-01 00:00:00+00' GROUP BY user_code
),
prices AS (
  SELECT symbol, AVG(price) AS avg_price FROM (SELECT DISTINCT activity_id, symbol, price FROM win
    WHERE kind = 'TRADE' AND price IS NOT NULL AND symbol IS NOT NULL) GROUP BY symbol
),
active AS (
  SELECT list_name, entity_type, entity_value FROM watchlist
  WHERE status = 'ACTIVE' AND (expires_at IS NULL OR expires_at > TIMESTAMPTZ '2026-03-01 00:00:00+00')
)
SELECT w.topic_partition, w.msg_offset, w.pos,
  CAST(w.user_code AS VARCHAR) AS user_code, CAST(COALESCE(w.code, w.id) AS VARCHAR) AS txn_id,
  CAST(COALESCE(fo.n, 0) AS INTEGER) AS deposit_fan_out,
  CAST(COALESCE(fi.n, 0) AS INTEGER) AS withdrawal_fan_in,
  CAST(COALESCE(ips.users, 1) AS INTEGER) AS ip_density,
  CAST(COALESCE(dv.n, 1) AS INTEGER) AS device_density,
  COALESCE(ips.newness, 0.0) AS cluster_newness_ratio,
  COALESCE(d.is_new_device, false) AS is_new_device,
  COALESCE(d.is_new_ip, false) AS is_new_ip,
  COALESCE(tf.is_impossible_travel, false) AS is_impossible_travel,
  CAST(NULL AS DOUBLE) AS time_since_critical_event,
  CASE WHEN w.total_balance_sum IS NULL OR w.total_balance_sum <= 0 THEN 1.0 ELSE w.amt / w.total_balance_sum END
    AS withdrawal_ratio,
  COALESCE(d.session_risk_score, 0) AS session_risk_score,
  COALESCE(sc.is_sanctioned, false) AS is_sanctioned,
  CAST(NULL AS DOUBLE) AS kyc_limit_utilization,
  0 AS source_risk_score,
  CAST(COALESCE(trunc(ac.destination_age_hours), 0) AS INTEGER) AS destination_age_hours,
  CASE WHEN w.amt <= 0 THEN 0.0 ELSE COALESCE(tr.vol, 0.0) / w.amt END AS passthrough_turnover,
  CAST(COALESCE(st.n, 0) AS INTEGER) AS structuring_velocity,
  CAST((w.create_at - w.profile_create_at) // 86400000 AS INTEGER) AS account_maturity,
  COALESCE(w.amt % 1 = 0, false) AS is_round_number,
  CAST(NULL AS DOUBLE) AS abnormal_pnl,
  CAST(NULL AS DOUBLE) AS days_since_whitelist_add,
  CASE WHEN w.create_at IS NULL THEN NULL WHEN lt.fiat IS NULL THEN 99999.0
       ELSE (w.create_at - lt.fiat) / 3600000.0 END AS hours_since_fiat_deposit,
  CASE WHEN pr.avg_price > 0 THEN (TRY_CAST(w.exchange_rate AS DOUBLE) - pr.avg_price) / pr.avg_price ELSE 0.0 END
    AS arbitrage_flag,
  TIMESTAMPTZ '2026-03-01 00:00:00+00' AS update_time,
  w.address AS destination_address,
  CASE WHEN ss.sd IS NULL OR ss.sd = 0 THEN 0.0 ELSE (w.amt - ss.avg_amount) / ss.sd END AS withdrawal_deviation,
  COALESCE(w.create_at - lt.crypto BETWEEN 0 AND 300000, false) AS rapid_cycling,
  CASE WHEN w.create_at IS NULL THEN NULL WHEN lt.login IS NULL OR w.create_at <= lt.login THEN 999999
       ELSE CAST((w.create_at - lt.login) // 60000 AS INTEGER) END AS time_since_user_login,
  w.amt AS withdrawal_amount,
  COALESCE(sc.sanctions_status, 'PENDING') AS sanctions_status,
  COALESCE(ac.age_status, 'PENDING') AS age_status,
  EXISTS (SELECT 1 FROM active a WHERE a.list_name = 'WHITELIST_USER'
          AND a.entity_value = CAST(w.user_code AS VARCHAR)) AS user_whitelisted,
  EXISTS (SELECT 1 FROM active a WHERE a.list_name = 'WHITELIST_ADDRESS' AND a.entity_value = w.address)
    AS address_whitelisted,
  EXISTS (SELECT 1 FROM active a WHERE a.list_name = 'BLACKLIST_USER'
          AND a.entity_value = CAST(w.user_code AS VARCHAR)) AS user_blacklisted,
  EXISTS (SELECT 1 FROM active a WHERE a.list_name = 'BLACKLIST_ADDRESS' AND a.entity_value = w.address)
    AS address_blacklisted,
  EXISTS (SELECT 1 FROM active a WHERE a.list_name = 'BLACKLIST_IP' AND a.entity_value = d.last_ip) AS ip_blacklisted,
  EXISTS (SELECT 1 FROM active a WHERE a.list_name = 'GREYLIST' AND a.entity_type = 'USER_CODE'
          AND a.entity_value = CAST(w.user_code AS VARCHAR)) AS user_greylisted,
  EXISTS (SELECT 1 FROM active a WHERE a.list_name = 'GREYLIST' AND a.entity_type = 'DESTINATION_ADDRESS'
          AND a.entity_value = w.address) AS address_greylisted,
  EXISTS (SELECT 1 FROM active a WHERE a.list_name = 'GREYLIST' AND a.entity_type = 'IP_ADDRESS'
          AND a.entity_value = d.last_ip) AS ip_greylisted,
  w.withdraw_currency, w.chain
FROM w
LEFT JOIN device_cache d ON d.user_code = w.user_code
LEFT JOIN travel_flags tf ON tf.user_code = w.user_code
LEFT JOIN fan_in fi ON fi.address = w.address
LEFT JOIN fan_out fo ON fo.address = w.address
LEFT JOIN ip_stats ips ON ips.ip = d.last_ip
LEFT JOIN dev dv ON dv.device_id = d.last_device_id
LEFT JOIN structuring st ON st.user_code = w.user_code
LEFT JOIN trade tr ON tr.user_code = w.user_code
LEFT JOIN stats ss ON ss.user_code = w.user_code
LEFT JOIN latest lt ON lt.user_code = w.user_code
LEFT JOIN prices pr ON pr.symbol = w.withdraw_currency
LEFT JOIN sanctions_cache sc ON sc.chain = w.chain AND sc.destination_address = w.address
LEFT JOIN age_cache ac ON ac.chain = w.chain AND ac.destination_address = w.address
