"""Readers for the three inputs: landed tables, JDBC tables and the vendor API."""
