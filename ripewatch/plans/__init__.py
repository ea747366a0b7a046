"""Whole jobs: the refresh cycle, the model store and the named table jobs."""
