"""Whole jobs: read inputs, run the operators, write tables."""
