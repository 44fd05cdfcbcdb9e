"""Readers for raw feeds and storage for job outputs."""
