"""End-to-end batch jobs that take input paths and maintain stored outputs."""
