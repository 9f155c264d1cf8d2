"""Column expressions and calendar helpers; nothing here triggers a Spark job."""
