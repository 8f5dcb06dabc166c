SELECT transaction_id, orderservice, transaction_timestamp, transaction_date, amount, tags, till, note
FROM legacy_rows
