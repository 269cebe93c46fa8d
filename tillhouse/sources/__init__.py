"""Readers for the raw table snapshots, the change feed and staged CSV and JSON files."""
