"""Column expressions: they run inside the JVM and never start a job."""
