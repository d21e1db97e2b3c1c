"""Readers for the raw zone: landed tables, CSV trees, JSON documents, listings."""
