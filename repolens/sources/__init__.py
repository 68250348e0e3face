"""Readers and writers: organization list, listing requests, topic and tables."""
