"""Column expressions for text, times, points and CSV records. All of them run in the JVM."""
