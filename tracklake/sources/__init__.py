"""Log schemas, input table reads and result table writes."""
