"""Column expressions shared by the operators; all evaluate in the JVM."""
