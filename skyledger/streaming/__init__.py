"""Streaming jobs that update tables incrementally as files land in a directory.

Each job reads ``data_dir/NAME.parquet`` as a stream, processes the available data, and returns its table. Rerunning
it with the same ``database_dir`` resumes where it left off, after either a clean stop or a failure.
"""
