"""Data sources and sinks: captures, topics, the Parquet warehouse and relational databases."""
