"""Relational operators for change detection and merging, built from DataFrame calls."""
