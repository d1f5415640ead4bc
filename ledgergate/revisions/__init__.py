"""Merge uploaded corrections into the sheet and propagate the changes downstream."""
