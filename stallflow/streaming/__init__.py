"""Structured Streaming jobs that resume from their checkpoints without losing or duplicating rows."""
