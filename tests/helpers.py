"""Small builders shared by the tests."""

from __future__ import annotations

from datetime import datetime, timezone

from wordbond.sources.tables import NGRAM_LINES

T0 = datetime(2026, 11, 1, tzinfo=timezone.utc)


def lines_df(spark, values, corpus="eng", source="eng-all/2gram/shard-000-000.seq"):
    """Shard lines built from raw values (all invented for the tests)."""
    rows = [(source, i * 10, v, corpus, T0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, NGRAM_LINES)


def rows_by_key(df, key, cols, digits=6):
    out = {}
    for r in df.collect():
        k = tuple(r[c] for c in key)
        out[k] = tuple(round(r[c], digits) if isinstance(r[c], float) else r[c] for c in cols)
    return out
