WITH scored AS (
  SELECT *, coalesce((raw_count - avg(raw_count) OVER w) / nullif(stddev_pop(raw_count) OVER w, 0), 0) AS raw_z,
         coalesce((distinct_count - avg(distinct_count) OVER w) / nullif(stddev_pop(distinct_count) OVER w, 0), 0)
           AS distinct_z
  FROM (SELECT orderservice, transaction_date, count(*) AS raw_count,
               count(DISTINCT transaction_id) AS distinct_count FROM dated_rows GROUP BY ALL)
  WINDOW w AS (PARTITION BY orderservice) QUALIFY count(*) OVER w >= 10
)
SELECT *, CASE WHEN round(least(abs(raw_z), abs(distinct_z)), 9) >= 3 THEN 'confirmed'
               WHEN round(abs(raw_z), 9) >= 3 THEN 'caused_by_repeats'
               WHEN round(abs(distinct_z), 9) >= 3 THEN 'hidden_by_repeats' END AS effect
FROM scored WHERE effect IS NOT NULL
