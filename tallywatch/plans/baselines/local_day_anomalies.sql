WITH located AS (
  SELECT orderservice, transaction_timestamp, coalesce(z.name, 'UTC') AS time_zone
  FROM dated_rows LEFT JOIN service_orders USING (orderservice) LEFT JOIN workshops w USING (workshop_id)
  LEFT JOIN pg_timezone_names() z ON z.name = w.time_zone AND regexp_matches(z.name,
    '^(Africa|America|Antarctica|Arctic|Asia|Atlantic|Australia|Europe|Indian|Pacific)/')
), local_days AS (
  SELECT orderservice, CAST(timezone(time_zone, timezone('UTC', transaction_timestamp)) AS DATE) AS local_date,
         time_zone, count(*) AS txn_count
  FROM located GROUP BY ALL
)
SELECT *, avg(txn_count) OVER w AS mean_count, stddev_pop(txn_count) OVER w AS std_count,
       count(*) OVER w AS days_observed,
       coalesce((txn_count - mean_count) / nullif(std_count, 0), 0) AS z_score
FROM local_days WINDOW w AS (PARTITION BY orderservice)
QUALIFY days_observed >= 10 AND round(abs(z_score), 9) >= 3
