"""Readers and writers for the working tables and standard genomics text formats."""
