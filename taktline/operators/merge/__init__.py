"""Merge a converted delivery into the warehouse, preserving existing rows and appending changes."""
