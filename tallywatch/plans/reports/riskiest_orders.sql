WITH spiking AS (
  SELECT workshop_id, orderservice, count(DISTINCT transaction_date) AS spike_days,
         CAST(coalesce(sum(amount), 0) AS DECIMAL(22,2)) AS spike_amount, max(z_score) AS max_z
  FROM anomalies JOIN dated_rows USING (orderservice, transaction_date) JOIN service_orders USING (orderservice)
  WHERE z_score > 0 AND workshop_id IS NOT NULL GROUP BY ALL
)
SELECT workshop_id, CAST(row_number() OVER w AS INT) AS risk_rank, orderservice, spike_days, spike_amount, max_z
FROM spiking WINDOW w AS (PARTITION BY workshop_id ORDER BY spike_amount DESC, orderservice)
QUALIFY risk_rank <= 10
