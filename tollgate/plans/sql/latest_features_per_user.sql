-- Each user's latest stored feature row: a null update_time first, then the greatest, ties by txn_id.
SELECT user_code, txn_id, update_time
FROM (SELECT user_code, txn_id, update_time,
             ROW_NUMBER() OVER (PARTITION BY user_code
                                ORDER BY update_time IS NULL DESC, update_time DESC, txn_id DESC) AS rn
      FROM feature_store)
WHERE rn = 1
