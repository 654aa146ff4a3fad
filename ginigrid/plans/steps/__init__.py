"""Intermediate tables from individual operators, for tracing a result back to its inputs."""
