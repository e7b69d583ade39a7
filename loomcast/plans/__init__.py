"""End-to-end jobs. Each takes its input paths and an output folder, and returns its main table."""
