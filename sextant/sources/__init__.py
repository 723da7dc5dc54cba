"""Readers and writers for the stored tables and raw exports."""
