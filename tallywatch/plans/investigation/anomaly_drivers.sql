WITH services AS (
  SELECT orderservice, a.transaction_date, txn_count, service_code, sign(z_score) AS direction,
         count(*) FILTER (r.transaction_date = a.transaction_date) AS actual_count,
         count(*) / any_value(days_observed) AS usual_count
  FROM anomalies a JOIN dated_rows r USING (orderservice) GROUP BY ALL
)
SELECT * EXCLUDE (direction) FROM services
QUALIFY row_number() OVER (PARTITION BY orderservice, transaction_date
  ORDER BY round(direction * (actual_count - usual_count), 9) DESC, service_code NULLS FIRST) = 1
