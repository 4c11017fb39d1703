"""Column expressions for money, time and order measures. All of them run inside the JVM."""
