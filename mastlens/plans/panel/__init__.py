"""Profiling and cleaning of the three-month subscriber panel."""
