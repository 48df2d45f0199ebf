"""Batch jobs that read inputs, run the operators and store results in a workspace."""
