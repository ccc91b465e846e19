"""Readers and writers for the landed tables, payloads and stored points."""
