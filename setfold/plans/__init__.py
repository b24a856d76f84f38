"""Whole jobs: the iterative fit and the batch jobs built on it."""
