"""Readers for flight tables, text files, zip archives and topics."""
