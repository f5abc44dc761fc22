"""Readers for tables, delimited text and archives, plus output and scratch storage."""
