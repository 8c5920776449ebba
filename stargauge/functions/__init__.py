"""Column expressions shared by the operators and models. All of them run inside the JVM."""
