"""Relational steps of a collocation job, each a DataFrame -> DataFrame function.

Most take ``by``: extra key columns (a corpus, a run, a request) that are carried
in front of ``decade`` in every grouping and join, so one job can score several
corpora or runs side by side without mixing their statistics.
"""
