"""Structured Streaming jobs: incremental Bronze loads from landed files and from the topic."""
