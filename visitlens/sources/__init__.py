"""Table schemas, readers and the jobs that load and merge raw files."""
