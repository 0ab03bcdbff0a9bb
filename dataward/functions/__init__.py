"""Column expressions shared by the table jobs (all JVM-side built-ins)."""
