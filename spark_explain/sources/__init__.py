"""Readers and writers for tables, raw text lines and saved models."""
