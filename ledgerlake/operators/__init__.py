"""DataFrame -> DataFrame building blocks: filters, joins, aggregations, rankings, audits."""
