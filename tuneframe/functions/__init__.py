"""Column expressions that take and return `Column` objects and run inside the JVM."""
