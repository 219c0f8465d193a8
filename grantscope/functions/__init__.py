"""Column expressions shared by the operators, using only built-in Spark functions."""
