"""Column expressions for parsing and normalizing export values. All of them run in the JVM."""
