"""Readers and parsers that convert each raw feed into typed rows."""
