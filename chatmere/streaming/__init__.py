"""Streaming jobs that resume from checkpoints without data loss or duplicates."""
