SELECT DISTINCT orderservice FROM dated_rows ORDER BY orderservice NULLS FIRST LIMIT 5000
