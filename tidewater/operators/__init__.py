"""DataFrame -> DataFrame operators: cleaning, deduplication, keys, fraud rules, warehouse and reports."""
