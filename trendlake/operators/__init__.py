"""Reusable DataFrame operators: mapping, nesting, joins, current rows, top-k."""
