"""Writing results: versioned Parquet tables and transactional JDBC loads."""
