"""The collocation computation shared by every job: records -> statistics -> scores -> result."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordbond.operators import counts as C
from wordbond.operators import records as R
from wordbond.operators import scoring as S
from wordbond.operators.joins import materialize
from wordbond.operators.ordering import number_rows
from wordbond.sources import tables

STOP_LIST_LANG = "eng"  # a staged run applies the English list to every corpus


def parsed_lines(lines: DataFrame) -> DataFrame:
    return R.parse_lines(lines)


def clean_records(lines: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
    """Raw shard lines -> clean ``decade, w1, w2, occurrences`` (malformed lines skipped)."""
    return R.clean_pairs(R.well_formed(R.parse_lines(lines)), keep_cols)


def corpus_lines(spark: SparkSession, tables_dir: str, lang: str) -> DataFrame:
    return tables.select_corpus(tables.ngram_lines(spark, tables_dir), lang)


def clean_stop_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.clean_stop_words(tables.stop_words(spark, tables_dir))


def run_records(spark: SparkSession, tables_dir: str, lang: str = "eng", remove_stop_words: bool = False,
                stop_lang: str = STOP_LIST_LANG, lines: DataFrame | None = None) -> DataFrame:
    """Clean records of one corpus, optionally without pairs holding a stop word of ``stop_lang``."""
    lines = corpus_lines(spark, tables_dir, lang) if lines is None else lines
    records = clean_records(lines)
    if remove_stop_words:
        records = R.drop_stop_pairs(records, R.stop_list(clean_stop_table(spark, tables_dir), stop_lang))
    return records


def pair_statistics(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Counted pairs with both marginals, written once: totals, scores and sums all read it.

    The counts are written too: the marginal aggregates and both joins read
    them, and column pruning would otherwise make each branch recount the
    records from the input.  Written tables also cut the lineage, so a lost
    executor costs a re-read, not a recount.
    """
    counts = materialize(C.bigram_counts(records, by), "counts")
    return materialize(C.attach_marginals(counts, by), "pair-stats")


def scores(pair_stats: DataFrame, by: Sequence[str] = (), total: str = "weighted") -> DataFrame:
    """Pair statistics with the decade total ``n`` and ``pmi``."""
    totals = C.decade_totals(pair_stats, by)
    return S.pmi(S.attach_totals(pair_stats, totals, by, total))


def relative(scored: DataFrame, by: Sequence[str] = (), score_col: str = "pmi", rel_col: str = "rel_pmi") -> DataFrame:
    sum_col = f"{score_col}_sum"
    sums = S.score_sums(scored, by, score_col, sum_col=sum_col, count_col="_scored")
    return S.relative_scores(scored, sums, by, score_col, sum_col=sum_col, rel_col=rel_col)


def result_order(score_col: str = "pmi", by_decade: bool = True) -> list[Column]:
    """Decade, score rounded to 6 places ascending, then the pair's words in binary order.

    ``by_decade=False`` orders by score first and puts the decade last, the
    order that keyed-text result files of a staged run are written in.
    """
    score, words = F.round(F.col(score_col), 6), [F.col("w1"), F.col("w2")]
    return [F.col("decade"), score, *words] if by_decade else [score, *words, F.col("decade")]


def collocations(records: DataFrame, min_pmi: float, rel_min_pmi: float, by: Sequence[str] = (),
                 total: str = "weighted", by_decade: bool = True) -> DataFrame:
    """The staged run's result: pairs passing both thresholds, numbered in result order within ``by``."""
    rel = relative(scores(pair_statistics(records, by), by, total), by)
    passing = S.threshold(rel, min_pmi, rel_min_pmi).select(*by, "decade", "w1", "w2", "pmi", "rel_pmi")
    return number_rows(passing, result_order(by_decade=by_decade), by)


def extract_collocations(records: DataFrame, min_pmi: float, rel_min_pmi: float, stop_words: DataFrame | None = None,
                         total: str = "weighted") -> DataFrame:
    """One call from clean records (decade, w1, w2, occurrences) to numbered collocations.

    ``stop_words`` (one column ``word``, lower case) removes pairs holding one
    of them before anything is counted; ``total`` picks the weighted (staged-run)
    or the corpus decade total.
    """
    if stop_words is not None:
        records = R.drop_stop_pairs(records, stop_words)
    return collocations(records, min_pmi, rel_min_pmi, total=total)
