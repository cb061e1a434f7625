"""Column expressions and SQL functions. All of them compile to Spark built-ins."""
