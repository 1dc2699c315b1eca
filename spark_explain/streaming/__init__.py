"""Scoring, monitoring and incremental refitting with Structured Streaming."""
