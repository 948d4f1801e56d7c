"""Readers and writers. Only this package and ``plans`` touch storage."""
