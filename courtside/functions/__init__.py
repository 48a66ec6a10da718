"""Column expressions that use only Spark's built-in functions and are safe in ANSI mode."""
