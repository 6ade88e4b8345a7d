"""Structured Streaming jobs that keep tables up to date between daily refreshes.

Records can arrive months late and must still be counted, so no job uses a watermark. Results do
not depend on micro-batch boundaries, arrival order or restarts.

Each `start_*` function takes raw input streams and a `StreamWorkspace`, and returns the running
queries. The corresponding `stream_*` entry point runs that job on its landing directories,
starting with a backfill of the history in a stored layer.
"""
