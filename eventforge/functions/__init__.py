"""Column expressions shared by every job.  All are built-in Spark functions,
so they run inside the JVM and whole-stage code generation."""
