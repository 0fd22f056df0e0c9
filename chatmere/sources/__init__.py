"""Data sources: topics, the event feed, the schema registry and file-based datasets."""
