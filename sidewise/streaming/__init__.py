"""Structured Streaming jobs.

Each job takes streaming DataFrames from any source and a directory for its checkpoint and output.
When restarted with the same directory, a job resumes without losing or duplicating rows.
"""
