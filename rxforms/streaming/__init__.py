"""Incremental jobs: decode drug-change rows as they arrive, keep the treatment
summary current, and land medication records exactly once.

All three read new files from a folder with Structured Streaming and keep their
progress in a checkpoint folder, so a stopped job resumes where it left off.
"""

from rxforms.streaming.jobs import (
    decode_detail_stream,
    land_medication_stream,
    summary_tables,
    summarize_detail_stream,
    update_summary,
)

__all__ = [
    "decode_detail_stream",
    "land_medication_stream",
    "summarize_detail_stream",
    "summary_tables",
    "update_summary",
]
