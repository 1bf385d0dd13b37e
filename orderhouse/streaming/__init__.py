"""Structured Streaming versions of the silver build and its consumers."""
