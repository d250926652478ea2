"""Readers and writers for the basket tables and CSV folders."""
