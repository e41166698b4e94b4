"""Structured Streaming jobs that process files as they arrive in a folder.

By default a job processes all available data and stops, which suits scheduled runs; with `every` it
keeps running. Its checkpoint is stored in its output folder, so a restart resumes where it stopped.
The queries here replay an input table in several batches, restarting the job after each.
"""
