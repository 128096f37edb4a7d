"""Structured Streaming jobs: applying order change captures as they arrive."""
