"""Column expressions and calendar helpers. All expressions use built-in Spark functions and run in the JVM."""
