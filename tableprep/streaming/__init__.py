"""Structured Streaming ingestion of landing folders."""
from tableprep.streaming.history import history_table, merge_history
from tableprep.streaming.profile import landing_profile, profile_landing

__all__ = [
    "history_table",
    "merge_history",
    "profile_landing",
]
