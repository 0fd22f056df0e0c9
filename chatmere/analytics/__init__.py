"""Reports on channels, broadcasts and chatters."""
