"""Column -> Column helpers. All are built-in Spark expressions, so they stay in the JVM."""
