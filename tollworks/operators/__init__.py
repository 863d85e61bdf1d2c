"""General operators the workloads are built from."""
