"""Restartable batch jobs that write reports and upload files."""
