"""Streaming jobs that ingest files incrementally.

Each job processes the available files and then stops; rerun it on any schedule to resume from its
checkpoint. No job uses a watermark, because late-arriving sales must still be taxed.
"""
