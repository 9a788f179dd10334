"""Column expressions and small array helpers. Nothing in this package triggers a Spark job."""
