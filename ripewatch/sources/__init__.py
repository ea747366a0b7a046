"""Readers for the sensor collection, its exports and the job's own record tables."""
