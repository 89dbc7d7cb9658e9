"""Column expressions for money, account attributes and delimited text, using only built-in Spark functions."""
