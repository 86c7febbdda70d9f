"""Readers and writers for the project's file formats and tables."""
