"""Readers for stored tables, topics and change feeds."""
