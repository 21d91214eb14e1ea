"""Column expressions that use only Spark built-in functions, so they run in the JVM."""
