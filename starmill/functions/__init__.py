"""Column expressions for dates, money and text that use only built-in Spark functions."""
