-- Per-account order and successful-payment totals, 30 days before 2025-05-01.
SELECT uid,
       coalesce(sum(m) FILTER (WHERE order_status_id = 11), 0.0) AS total_payment,
       count(*) FILTER (WHERE order_status_id = 11) AS payment_count,
       coalesce(sum(m) FILTER (WHERE order_status_id = 1), 0.0) AS success_total_payment,
       count(*) FILTER (WHERE order_status_id = 1) AS success_payment_count
FROM (SELECT uid, order_status_id, coalesce(pay_money::DOUBLE, 0.0) AS m FROM payment_log
      WHERE uid IS NOT NULL AND test_order = 0 AND order_status_id IN (11, 1)
        AND pay_time >= TIMESTAMP '2025-04-01' AND pay_time < TIMESTAMP '2025-05-01')
GROUP BY uid
