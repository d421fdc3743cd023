"""Structured Streaming jobs that keep tables up to date as readings and files arrive.

No watermark is set, because late data must never be dropped. State is kept in the published tables
rather than in a state store, which would grow without bound.
"""
