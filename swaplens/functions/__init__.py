"""Column expressions shared by the analyses (all native Spark SQL functions)."""
