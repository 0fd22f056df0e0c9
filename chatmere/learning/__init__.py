"""Models trained on chat behaviour."""
