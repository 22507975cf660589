"""Structured Streaming versions of the ingest and counting jobs.

All of them keep their progress in a checkpoint folder, so a stopped job
resumes where it left off: every input file is processed exactly once and
state (running counts and sums) survives restarts and lost executors."""
