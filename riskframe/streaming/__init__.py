"""Incremental jobs on Structured Streaming: files are picked up as they land, progress and
de-duplication state live in a checkpoint, and results go to tables in the work folder."""
