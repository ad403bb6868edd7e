"""Serve lookup requests for invoice documents and their predictions."""
