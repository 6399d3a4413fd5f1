"""Catalog work: all-or-nothing publishing, table maintenance and loads."""
