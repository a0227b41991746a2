"""DataFrame -> DataFrame operators: filters, joins, aggregations and graph steps."""
