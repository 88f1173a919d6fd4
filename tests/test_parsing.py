"""Irregular shard lines: what is kept, filtered or malformed, and why."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import lines_df
from wordbond.operators import records as R
from wordbond.plans import core
from wordbond.plans.runs import check_args


@pytest.mark.parametrize("value, outcome", [
    ("aa bb cc\t1990\t1", ("aa", "bb")),
    ("aa aa\t1990\t1", ("aa", "aa")),
    ("aé bb_NOUN\t1990\t1", ("aé", "bb_NOUN")),
    ("éa bb\t1990\t1", "filtered"),
    (" aa bb\t1990\t1", "filtered"),
    ("aa  bb\t1990\t1", "filtered"),
    ("aa \t1990\t1", "filtered"),
    ("aa\t1990\t1", "ngram"),
    ("aa bb\t199x\t1", "year"),
    ("aa bb\t1990", "fields"),
    ("3rd bb\t1990\tx", "count"),
    ("aa bb\t 1990\t1", ("aa", "bb")),
    ("a,b c#(\t1990\t1", ("a,b", "c#(")),
    ("", "fields"),
    ("aa bb\t1990\t12.0", "count"),
    ("aa bb\t1990\t-12", ("aa", "bb")),
    ("aa bb\t99999999999\t1", "year"),
    ("aa bb\t1990\t99999999999", ("aa", "bb")),
    ("aa bb\r\t1990\t1\r", ("aa", "bb")),
])
def test_irregular_lines(spark, value, outcome):
    parsed = R.parse_lines(lines_df(spark, [value])).first()
    kept = core.clean_records(lines_df(spark, [value])).collect()
    if outcome in R.MALFORMED_REASONS:
        assert parsed.reason == outcome
        assert kept == []
    elif outcome == "filtered":
        assert parsed.reason is None and kept == []
    else:
        assert parsed.reason is None
        assert [(r.w1, r.w2) for r in kept] == [outcome]


def test_strict_parse_fails_on_malformed(spark):
    parsed = R.parse_lines(lines_df(spark, ["aa bb\t1990\t1", "aa bb\t19x0\t1"]))
    with pytest.raises(ValueError, match="19x0"):
        R.fail_on_malformed(parsed)


def test_decade_keeps_the_year_sign(spark):
    rows = core.clean_records(lines_df(spark, ["aa bb\t1999\t1", "aa bb\t-12\t1", "aa bb\t0\t1"])).collect()
    assert sorted(r.decade for r in rows) == [-10, 0, 1990]


def test_stop_words_are_cleaned(spark):
    # A made-up word list with the usual blemishes: case, padding, CR, blanks and a comment.
    raw = spark.createDataFrame([("eng", "The"), ("eng", " the\r"), ("eng", ""), ("eng", "# list"),
                                 ("heb", "של "), ("eng", "   ")], "lang string, word string")
    got = sorted(tuple(r) for r in R.clean_stop_words(raw).collect())
    assert got == [("eng", "the"), ("heb", "של")]


@pytest.mark.parametrize("args, reason", [
    (None, "no_args"),
    (["prog", "1", "0", "eng", "0"], "arg_count"),
    (["1", None, "eng", "0"], "null_arg"),
    (["1", "0", "Heb", "0"], "lang"),
    (["1", "0", " eng", "0"], "lang"),
    (["1", "0", "eng", "yes"], "stop_flag"),
    (["abc", "0", "eng", "0"], "min_pmi"),
    (["1,5", "0", "eng", "0"], "min_pmi"),
    (["NaN", "0", "eng", "0"], "min_pmi"),
    (["-Infinity", "0", "eng", "0"], "min_pmi"),
    (["2", "5%", "eng", "0"], "rel_min_pmi"),
    ([" 2.0 ", "1E-5", "heb", "1"], None),
    (["1.", ".5", "eng", "0"], None),
])
def test_run_arguments(spark, args, reason):
    got, _ = check_args(args)
    assert got == reason
    from pyspark.sql import functions as F

    from wordbond.plans.runs import request_check
    df = spark.createDataFrame([(args,)], "args array<string>")
    col_reason, _, _ = request_check(F.col("args"))
    assert df.select(col_reason.alias("r")).first().r == reason
