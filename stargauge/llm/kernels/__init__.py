"""NumPy and Arrow kernels that a task runs on one bounded slice of texts or vectors."""
