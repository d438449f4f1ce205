"""Readers and landers for the retail sources."""
