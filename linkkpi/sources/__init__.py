"""Inputs: landed tables and delivered feed files."""
