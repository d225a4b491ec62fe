"""Structured Streaming jobs: continuous daily consolidation, log storage, ingest and
running popularity counts.  Every job keeps its progress in a checkpoint folder and
writes through an exactly-once sink, so a restart neither loses nor repeats rows."""
