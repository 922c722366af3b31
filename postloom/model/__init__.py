"""Schemas of the archive's input documents and output tables. Declarations only."""
