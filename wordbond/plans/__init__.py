"""Whole jobs built from the operators.  Each public job takes (spark, tables_dir, ...)."""
