"""Structured Streaming jobs over the landed feeds and the API page table."""
