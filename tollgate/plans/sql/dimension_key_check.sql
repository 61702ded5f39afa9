-- Key values that occur more than once in the keyed input tables.
SELECT 'user_profiles' AS table_name, COALESCE(CAST(user_code AS VARCHAR), '') AS key_text, COUNT(*) AS row_count
FROM user_profiles GROUP BY user_code HAVING COUNT(*) > 1
UNION ALL
SELECT 'device_cache', COALESCE(CAST(user_code AS VARCHAR), ''), COUNT(*)
FROM device_cache GROUP BY user_code HAVING COUNT(*) > 1
UNION ALL
SELECT 'travel_flags', COALESCE(CAST(user_code AS VARCHAR), ''), COUNT(*)
FROM travel_flags GROUP BY user_code HAVING COUNT(*) > 1
UNION ALL
SELECT 'sanctions_cache', COALESCE(chain, '') || '|' || COALESCE(destination_address, ''), COUNT(*)
FROM sanctions_cache GROUP BY chain, destination_address HAVING COUNT(*) > 1
UNION ALL
SELECT 'age_cache', COALESCE(chain, '') || '|' || COALESCE(destination_address, ''), COUNT(*)
FROM age_cache GROUP BY chain, destination_address HAVING COUNT(*) > 1
UNION ALL
SELECT 'feature_store', COALESCE(user_code, '') || '|' || COALESCE(txn_id, ''), COUNT(*)
FROM feature_store GROUP BY user_code, txn_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'watchlist', COALESCE(list_name, '') || '|' || COALESCE(entity_type, '') || '|' || COALESCE(entity_value, ''),
       COUNT(*)
FROM watchlist GROUP BY list_name, entity_type, entity_value HAVING COUNT(*) > 1
