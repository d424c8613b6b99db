"""Readers for stored tables and for landed archive files."""
