"""End-to-end batch jobs. Each writes its tables under an output location and is safe to rerun."""
