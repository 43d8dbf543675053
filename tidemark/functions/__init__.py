"""Column-level helpers: all built-in Spark expressions, evaluated in the JVM."""
