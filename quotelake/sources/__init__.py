"""Readers and writers: landed quote files, tables, topics and the JSON lake."""
