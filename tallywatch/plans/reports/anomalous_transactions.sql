SELECT transaction_id, orderservice, transaction_timestamp, transaction_date, amount, channel, payment_method, note
FROM dated_rows JOIN anomalies USING (orderservice, transaction_date)
