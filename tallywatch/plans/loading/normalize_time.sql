SELECT transaction_id, written_time, transaction_timestamp, transaction_date FROM legacy_rows
