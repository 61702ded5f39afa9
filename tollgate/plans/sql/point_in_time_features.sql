-- Features of each withdrawal from what was known when it was created, worked out row by row.
WITH messages AS (
    SELECT DISTINCT topic_partition, msg_offset, value::JSON AS m FROM withdraw_messages
    WHERE json_valid(value)
), images AS (
    SELECT topic_partition, msg_offset, (i.range)::INT AS pos, m->'data'->(i.range) AS r
    FROM messages, range(json_array_length(m->'data')::BIGINT) AS i
    WHERE json_type(m) = 'OBJECT' AND json_type(m->'data') = 'ARRAY' AND m->>'type' IN ('INSERT', 'UPDATE')
), fields AS (
    SELECT topic_partition, msg_offset, pos,
           CASE WHEN regexp_full_match(r->>'user_code', '[+-]?[0-9]+') THEN TRY_CAST(r->>'user_code' AS BIGINT) END AS user_code,
           CASE WHEN regexp_full_match(r->>'create_at', '[+-]?[0-9]+') THEN TRY_CAST(r->>'create_at' AS BIGINT) END AS create_at,
           r->>'address' AS address, r->>'withdraw_currency' AS currency,
           TRY_CAST(r->>'withdraw_amount' AS DOUBLE) AS amt, TRY_CAST(r->>'exchange_rate' AS DOUBLE) AS rate
    FROM images WHERE json_type(r) = 'OBJECT'
), w AS (
    SELECT f.*, make_timestamptz(f.create_at * 1000) AS t FROM fields f JOIN user_profiles p USING (user_code)
    WHERE f.create_at IS NOT NULL
), a AS (SELECT DISTINCT * FROM account_activity
), by_user AS (
    SELECT topic_partition, msg_offset, pos,
           count(*) FILTER (kind = 'WITHDRAWAL' AND day AND amount >= 9000 AND amount < 10000) AS structured,
           coalesce(sum(amount) FILTER (kind = 'TRADE' AND day), 0) AS volume,
           avg(amount) FILTER (kind = 'WITHDRAWAL' AND quarter) AS mean,
           CASE WHEN min(amount) FILTER (kind = 'WITHDRAWAL' AND quarter) < max(amount) FILTER (kind = 'WITHDRAWAL' AND quarter)
                THEN stddev_samp(amount) FILTER (kind = 'WITHDRAWAL' AND quarter) END AS spread,
           epoch_ms(max(event_time) FILTER (kind = 'FIAT_DEPOSIT')) AS fiat,
           epoch_ms(max(event_time) FILTER (kind = 'CRYPTO_DEPOSIT')) AS crypto,
           epoch_ms(max(event_time) FILTER (kind = 'LOGIN')) AS login
    FROM (SELECT w.topic_partition, w.msg_offset, w.pos, a.*, event_time > t - INTERVAL 24 HOUR AS day, event_time > t - INTERVAL 2160 HOUR AS quarter
          FROM w JOIN a ON a.user_code = w.user_code AND event_time <= t AND ingested_at <= t)
    GROUP BY ALL
), by_address AS (
    SELECT topic_partition, msg_offset, pos, count(DISTINCT a.user_code) FILTER (kind = 'WITHDRAWAL') AS fan_in,
           count(DISTINCT a.user_code) FILTER (kind = 'CRYPTO_DEPOSIT') AS fan_out
    FROM w JOIN a ON a.address = w.address AND event_time <= t AND ingested_at <= t AND event_time > t - INTERVAL 24 HOUR GROUP BY ALL
), by_symbol AS (
    SELECT topic_partition, msg_offset, pos, avg(price) AS price
    FROM w JOIN a ON a.symbol = w.currency AND kind = 'TRADE' AND event_time <= t AND ingested_at <= t AND event_time > t - INTERVAL 24 HOUR GROUP BY ALL
), l AS (
    SELECT *, CASE WHEN list_name = 'GREYLIST' THEN entity_type ELSE '' END AS grey FROM watchlist WHERE status = 'ACTIVE'
), flags AS (
    SELECT topic_partition, msg_offset, pos,
           bool_or(list_name = 'WHITELIST_USER' AND of_user) AS uw, bool_or(list_name = 'WHITELIST_ADDRESS' AND NOT of_user) AS aw,
           bool_or(list_name = 'BLACKLIST_USER' AND of_user) AS ub, bool_or(list_name = 'BLACKLIST_ADDRESS' AND NOT of_user) AS ab,
           bool_or(grey = 'USER_CODE' AND of_user) AS ug, bool_or(grey = 'DESTINATION_ADDRESS' AND NOT of_user) AS ag
    FROM (SELECT w.topic_partition, w.msg_offset, w.pos, l.*, true AS of_user FROM w JOIN l ON entity_value = w.user_code::VARCHAR
            AND created_at <= t AND (expires_at IS NULL OR expires_at > t)
          UNION ALL
          SELECT w.topic_partition, w.msg_offset, w.pos, l.*, false FROM w JOIN l ON entity_value = w.address
            AND created_at <= t AND (expires_at IS NULL OR expires_at > t)) GROUP BY ALL
)
SELECT topic_partition, msg_offset, pos, user_code, create_at,
       coalesce(fan_out, 0)::INT AS deposit_fan_out, coalesce(fan_in, 0)::INT AS withdrawal_fan_in,
       coalesce(structured, 0)::INT AS structuring_velocity,
       CASE WHEN amt <= 0 THEN 0.0 ELSE coalesce(volume, 0) / amt END AS passthrough_turnover,
       CASE WHEN spread IS NULL THEN 0.0 ELSE (amt - mean) / spread END AS withdrawal_deviation,
       CASE WHEN price > 0 THEN (rate - price) / price ELSE 0.0 END AS arbitrage_flag,
       CASE WHEN fiat IS NULL THEN 99999.0 ELSE (create_at - fiat) / 3600000.0 END AS hours_since_fiat_deposit,
       coalesce(create_at - crypto BETWEEN 0 AND 300000, false) AS rapid_cycling,
       CASE WHEN login IS NULL OR create_at <= login THEN 999999 ELSE ((create_at - login) // 60000)::INT END AS time_since_user_login,
       coalesce(uw, false) AS user_whitelisted, coalesce(aw, false) AS address_whitelisted,
       coalesce(ub, false) AS user_blacklisted, coalesce(ab, false) AS address_blacklisted,
       coalesce(ug, false) AS user_greylisted, coalesce(ag, false) AS address_greylisted
FROM w LEFT JOIN by_user USING (topic_partition, msg_offset, pos) LEFT JOIN by_address USING (topic_partition, msg_offset, pos)
LEFT JOIN by_symbol USING (topic_partition, msg_offset, pos) LEFT JOIN flags USING (topic_partition, msg_offset, pos)
