"""Mergeable time-bucketed rollups, their refresh logic, and the charts that read them."""
