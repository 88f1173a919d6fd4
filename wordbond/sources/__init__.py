"""Readers for the input tables and the keyed-text stage files."""
