"""End-to-end jobs. Each takes a Spark session and a folder of Parquet tables."""
