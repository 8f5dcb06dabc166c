WITH RECURSIVE links AS MATERIALIZED (
  SELECT DISTINCT orderservice, 'order ' || orderservice AS order_node, 'card ' || card_token AS card_node,
         orderservice IN (SELECT orderservice FROM case_reviews WHERE verdict = 'fraud') AS is_seed
  FROM service_transactions WHERE orderservice IS NOT NULL AND card_token IS NOT NULL
), edges(node, neighbour, seed) AS MATERIALIZED (
  SELECT order_node, card_node, CAST(is_seed AS DOUBLE) FROM links
  UNION ALL SELECT card_node, order_node, 0 FROM links
), risks(step, node, risk) AS (
  SELECT DISTINCT 0, node, seed FROM edges
  UNION ALL
  SELECT step + 1, e.node, seed / 2 + avg(risk) / 2
  FROM edges e JOIN risks r ON r.node = e.neighbour WHERE step < 10 GROUP BY step, e.node, seed
)
SELECT orderservice, is_seed, count(*) AS card_count, risk
FROM links JOIN risks ON node = order_node AND step = 10 GROUP BY ALL
