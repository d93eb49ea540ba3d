"""The sales warehouse built from the operators: bronze ingestion, silver cleansing, the gold
star schema, data-quality checks, reports and the load jobs that store them."""
