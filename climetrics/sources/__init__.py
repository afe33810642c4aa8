"""Readers and flatteners for the input tables."""
