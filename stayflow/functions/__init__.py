"""Column builders: text, time and feature expressions used by the jobs."""
