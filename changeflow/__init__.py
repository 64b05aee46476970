"""Change data capture on Apache Spark and Parquet."""
