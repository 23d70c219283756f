"""Column expressions that use Spark built-in functions so that they run in the JVM."""
