"""Structured Streaming jobs.

Each job processes the files that have arrived since its last run, then returns all results stored
so far. Rerun it with the same ``output`` directory to resume after a stop or a failure.
"""
