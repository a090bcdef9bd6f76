"""Column expressions shared by the jobs; all are built-in Spark functions
that stay inside whole-stage code generation."""
