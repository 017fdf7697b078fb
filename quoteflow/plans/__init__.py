"""Batch jobs. Each takes its sources and targets as arguments and raises if a step fails."""
