"""Idempotent table writers."""
