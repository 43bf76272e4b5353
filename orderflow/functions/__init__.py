"""Column expressions shared by the operators; all are Spark SQL built-ins."""
