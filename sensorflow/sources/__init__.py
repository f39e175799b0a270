"""Readers that turn landed data into typed DataFrames: tables, raw lines, topic records."""
