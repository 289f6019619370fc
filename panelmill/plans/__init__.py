"""End-to-end jobs that orchestrate sources, operators and outputs."""
