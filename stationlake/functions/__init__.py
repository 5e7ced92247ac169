"""Column expressions. All run in the JVM and give the same result with ANSI mode on or off."""
