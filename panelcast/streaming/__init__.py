"""Incremental maintenance of the current observations and signals: batch upserts and streaming queries."""
