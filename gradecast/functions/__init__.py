"""Column expressions. Each is made of built-in functions, so it runs inside the JVM."""
