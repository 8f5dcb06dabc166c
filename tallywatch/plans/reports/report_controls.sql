WITH scoped AS (
  SELECT request_id, min_date, max_date,
         coalesce(start_date, min_date) AS range_start, coalesce(end_date, max_date) AS range_end
  FROM report_requests,
       (SELECT min(transaction_date) AS min_date, max(transaction_date) AS max_date FROM dated_rows)
)
SELECT *,
       coalesce(min_date <= range_start AND range_start <= range_end AND range_end <= max_date, false)
         AS range_valid,
       (SELECT count(*) FROM dated_rows WHERE transaction_date < range_start) AS txns_before,
       (SELECT count(*) FROM dated_rows WHERE transaction_date > range_end) AS txns_after,
       (SELECT count(DISTINCT [orderservice]) FROM dated_rows
        WHERE transaction_date BETWEEN range_start AND range_end) AS range_orders
FROM scoped
