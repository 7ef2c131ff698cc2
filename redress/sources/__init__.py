"""Readers and writers: landed tables, ZIP archives, exports and stored tables."""
