SELECT orderservice, transaction_date, workshop_id, txn_count, count(*) OVER w AS peer_days,
       avg(txn_count) OVER w AS peer_mean, stddev_pop(txn_count) OVER w AS peer_std,
       coalesce((txn_count - peer_mean) / nullif(peer_std, 0), 0) AS z_score
FROM (SELECT * EXCLUDE (z_score) FROM scored_days WHERE days_observed < 10) JOIN service_orders USING (orderservice)
WHERE workshop_id IS NOT NULL
WINDOW w AS (PARTITION BY workshop_id)
QUALIFY peer_days >= 10 AND round(abs(z_score), 9) >= 3
