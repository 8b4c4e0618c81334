"""Readers for the raw feeds."""
