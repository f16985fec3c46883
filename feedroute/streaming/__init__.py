"""Structured Streaming jobs: file streams in, files or existing tables out."""
from feedroute.streaming.runner import AVAILABLE_NOW, await_done, run_to_files, run_with_lookup, start_to_files

__all__ = [
    "AVAILABLE_NOW",
    "await_done",
    "run_to_files",
    "run_with_lookup",
    "start_to_files",
]
