"""Readers and writers that turn source files and raw tables into cleaned, typed rows."""
