"""Column expressions. All except Unicode composition run in the JVM."""
