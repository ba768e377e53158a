"""Machine learning models for tracks and images."""
