"""Readers: stored tables, landed API responses, CSV snapshots and HTTP endpoints."""
