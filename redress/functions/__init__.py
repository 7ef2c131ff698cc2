"""Column expressions built from Spark SQL functions (no Python UDFs)."""
