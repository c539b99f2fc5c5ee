"""Structured Streaming jobs for incoming claim files, claim rows and audit rows."""
