"""Readers for the source tables and extract files, and the writers of the jobs."""
