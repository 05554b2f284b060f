"""Readers: log tables and files, topic messages and saved layers."""
