SELECT DISTINCT orderservice FROM legacy_rows WHERE transaction_date IS NOT NULL
ORDER BY orderservice NULLS FIRST LIMIT 5000
