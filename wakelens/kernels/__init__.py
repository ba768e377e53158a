"""NumPy helpers that run inside tasks, on one image or one batch of rows at a time."""
