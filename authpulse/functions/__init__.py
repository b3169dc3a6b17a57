"""Business rules as column expressions. All use built-in Spark functions, evaluated in the JVM."""
