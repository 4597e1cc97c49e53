"""Readers and writers for the farm tables."""
