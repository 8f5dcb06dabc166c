SELECT CAST(row_number() OVER w AS INT) AS anomaly_rank, *
FROM anomalies
WINDOW w AS (ORDER BY round(abs(z_score), 9) DESC, orderservice NULLS FIRST, transaction_date)
QUALIFY anomaly_rank <= 1000
