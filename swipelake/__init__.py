"""Card payment ingestion, cleaning, metrics and fraud analytics on Apache Spark."""
