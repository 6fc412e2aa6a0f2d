"""Column expressions for markup, dates, numbers and the business calendar. All of them run in the JVM."""
