"""Readers and writers for feeds and star tables."""
