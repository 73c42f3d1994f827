"""Readers and writers of the landed tables, landing folders and API feeds."""
