"""Readers for source tables, landing zones and landed JSON lines."""
