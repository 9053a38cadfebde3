"""Readers and writers for files, message channels, stored tables and shared scratch space."""
