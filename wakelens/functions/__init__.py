"""Column expressions for timestamps, positions, distances and file names."""
