"""Structured Streaming jobs over landing bronze documents and landed files."""
