WITH spikes AS (
  SELECT orderservice, customer_id, transaction_date, count(*) OVER (PARTITION BY orderservice) AS spike_days
  FROM anomalies JOIN service_orders USING (orderservice) WHERE z_score > 0
)
SELECT a.orderservice AS order_a, b.orderservice AS order_b, customer_id, count(*) AS shared_days,
       min(transaction_date) AS first_date, max(transaction_date) AS last_date,
       count(*) / (max(a.spike_days) + max(b.spike_days) - count(*)) AS overlap
FROM spikes a JOIN spikes b USING (customer_id, transaction_date)
WHERE a.orderservice < b.orderservice GROUP BY ALL HAVING count(*) >= 2
