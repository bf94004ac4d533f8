"""Column expressions and data type utilities. Nothing here triggers a Spark job."""
