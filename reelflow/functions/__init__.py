"""Column expressions used by the operators: all JVM built-ins, no Python UDFs."""
