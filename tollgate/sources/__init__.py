"""Readers for the keyed tables, the withdrawal change feed and handler payloads."""
