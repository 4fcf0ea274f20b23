"""Table definitions and write operations for the reporting mart."""
