"""Shared test utilities: synthetic data, row-by-row reference implementations of the jobs, and assertions."""
