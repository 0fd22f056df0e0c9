"""Batch jobs that move records between the feed, the topics and the lake."""
