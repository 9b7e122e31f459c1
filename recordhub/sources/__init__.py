"""Readers for stored tables and for drop folders of files in six formats."""
