"""Structured Streaming jobs: orders ingest, pair counts and product rates.

All three run with ``trigger(availableNow=True)``: each run processes the
files present in the source folder and stops, and the next run continues
from the checkpoint.  The same functions serve a continuously running query
by changing the trigger.
"""
