"""Readers with explicit schemas for the three sources, as stored tables or delivered files."""
