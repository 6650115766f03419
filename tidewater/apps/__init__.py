"""Long-running applications built from the library's jobs."""
