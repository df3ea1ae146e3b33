-- Orders placed (status 11, not test) of the 30 days before 2025-05-01, null amounts as 0.
SELECT uid, coalesce(pay_money::DOUBLE, 0.0) AS money, pay_time AS action_time
FROM payment_log
WHERE uid IS NOT NULL AND order_status_id = 11 AND test_order = 0
  AND pay_time >= TIMESTAMP '2025-04-01' AND pay_time < TIMESTAMP '2025-05-01'
