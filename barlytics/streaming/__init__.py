"""Structured Streaming queries and utilities to start, resume and monitor them."""
