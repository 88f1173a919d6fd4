"""Structured Streaming jobs over shard lines as they are delivered.

Each job reads the lines as a file stream, keeps its progress and state in a
checkpoint folder, and can be stopped and restarted at any point without
losing or double-counting a line.  ``run_to_end`` drives a job over all
lines present now (``availableNow``), which is how batch callers and tests
use them.
"""
