"""Column expressions shared by the operators and jobs. All of them run in the JVM."""
