"""Column-to-column functions: lenient numbers, cell cleaning, strict sums and age bands."""
