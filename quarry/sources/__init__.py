"""Readers for raw tables and delimited files, the star schema and the snapshot table store."""
