"""Readers for source tables and CSV deliveries, and storage for job outputs."""
