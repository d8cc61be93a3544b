"""Individual stages of the main jobs, each run in isolation on full tables.

Use these to inspect intermediate results when debugging a load, a cross-match or the report. They call the same
functions as the main jobs.
"""
