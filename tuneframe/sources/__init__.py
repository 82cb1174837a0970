"""Readers and writers for tables, object stores, JSON files and scratch storage."""
