"""Readers for the raw tables and landed downloads, and writers for job outputs."""
