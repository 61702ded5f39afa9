-- Rules in force (status exactly ACTIVE) in evaluation order: priority ascending, nulls last, then rule_id.
SELECT CAST(ROW_NUMBER() OVER (ORDER BY priority ASC NULLS LAST, rule_id ASC) AS INTEGER) AS eval_order,
       rule_id, rule_name, logic_expression, action, narrative, priority, status
FROM risk_rules
WHERE status = 'ACTIVE'
