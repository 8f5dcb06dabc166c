WITH base_amounts AS (
  SELECT amount, row_number() OVER (ORDER BY amount) AS place, count(*) OVER () AS n
  FROM dated_rows WHERE transaction_date < DATE '2024-05-01' AND amount IS NOT NULL
), edges AS (
  SELECT amount AS edge FROM base_amounts, range(1, 10) t(k) WHERE place = (k * n + 9) // 10
), binned AS (
  SELECT workshop_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month_start,
         unnest(['hour', 'service', 'channel', 'method', 'amount']) AS feature,
         unnest([CAST(hour(transaction_timestamp) AS VARCHAR), service_code,
                 nullif(lower(trim(channel, ' ')), ''), nullif(lower(trim(payment_method, ' ')), ''),
                 CASE WHEN amount IS NOT NULL THEN
                   CAST((SELECT count(*) FROM edges WHERE edge < amount) AS VARCHAR) END]) AS bin
  FROM dated_rows LEFT JOIN service_orders USING (orderservice)
), cells AS (
  SELECT workshop_id, month_start, feature, bin, count(*) AS n
  FROM binned WHERE workshop_id IS NOT NULL GROUP BY ALL
  UNION ALL SELECT NULL, month_start, feature, bin, count(*) FROM binned GROUP BY ALL
), compared AS (
  SELECT m.workshop_id, m.month_start, feature, bin,
         coalesce(sum(n) FILTER (c.month_start < DATE '2024-05-01'), 0) AS in_base,
         coalesce(sum(n) FILTER (c.month_start = m.month_start), 0) AS in_month
  FROM (SELECT DISTINCT workshop_id, month_start FROM cells WHERE month_start >= DATE '2024-05-01') m
  JOIN cells c ON c.workshop_id IS NOT DISTINCT FROM m.workshop_id
  GROUP BY ALL HAVING in_base + in_month > 0
), shares AS (
  SELECT *, (in_base + 0.5) / sum(in_base + 0.5) OVER w AS p,
         (in_month + 0.5) / sum(in_month + 0.5) OVER w AS q
  FROM compared WINDOW w AS (PARTITION BY workshop_id, month_start, feature)
)
SELECT workshop_id, month_start, feature, CAST(sum(in_base) AS BIGINT) AS base_txns,
       CAST(sum(in_month) AS BIGINT) AS month_txns, sum((q - p) * ln(q / p)) AS drift_score
FROM shares GROUP BY ALL HAVING base_txns > 0
