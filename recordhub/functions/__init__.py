"""Column expressions and naming rules. Nothing here triggers a Spark job."""
