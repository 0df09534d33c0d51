"""Readers and writers for landed files and catalog tables."""
