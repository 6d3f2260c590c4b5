"""Batch jobs that compose operators and store their results."""
