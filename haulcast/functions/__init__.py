"""Column expressions. All use built-in Spark functions and are independent of the session time zone."""
