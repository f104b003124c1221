"""Column expressions that parse malformed or inconsistent values without failing the job."""
