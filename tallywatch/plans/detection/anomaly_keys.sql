SELECT DISTINCT orderservice, transaction_date FROM anomalies
