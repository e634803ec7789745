"""Readers for the input tables, and writers for feeds, tables and intermediate results."""
