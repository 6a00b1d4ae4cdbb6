"""Column expressions for parsing timestamps, titles and event codes. All run in the JVM."""
