"""Structured Streaming jobs: keyword alerts, per-sender state, hourly
keyword counts and dump-file ingestion. Each keeps its progress in a
checkpoint folder, so a stopped query resumes where it left off."""
