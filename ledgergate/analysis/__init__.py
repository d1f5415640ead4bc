"""Validation summaries and audits of the sheet, master data and posting rules."""
