"""Column expressions that use only Spark built-in functions, so execution stays in the JVM."""
