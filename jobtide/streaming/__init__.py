"""Structured Streaming jobs.

Each job takes a session, an input directory of `<table>.parquet` files, and optionally an output
directory, a checkpoint directory and an `Intake`. By default, a job processes all available data,
stops, and returns its result table. Rerunning with the same directories resumes from the checkpoint.
"""
