"""Column expressions that run in the JVM, independent of ANSI mode and the session time zone."""
