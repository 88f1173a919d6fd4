"""Quality classifier: perplexity under a modified Kneser-Ney model of trusted text."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordbond.operators.joins import lookup_join
from wordbond.operators.ordering import top_k
from wordbond.session import WorkFolder
from wordbond.sources.tables import documents, table_path

ORDER = 5
# Labelled documents per class that the models are fitted on, at most.
SAMPLE = 4000
# Share of trusted documents, per language, that lie within the thresholds.
QUANTILE = 0.999
# Characters of typical text that every document is credited with.
PRIOR = 100
# Telling words lie far above anything in clean text, so the limit on suspicion is a multiple of a lower quantile,
# which one odd document in a small sample does not move.
SUSPICION_QUANTILE, MARGIN = 0.99, 2.0
# A quantile of few documents is uncertain, so clean text may exceed it slightly.
ALLOWANCE = 1.05
START, END, AGAIN = "\x02", "\x03", "\x04"
# Quantiles are exact to one in so many documents.
ACCURACY = 100_000
# Scored words each Python worker remembers.
REMEMBERED = 300_000


def spelled(words: list[str]) -> Iterator[str]:
    """Words with their edges marked; a word that repeats the one before it becomes a repeat mark."""
    last = None
    for word in words:
        yield START + (AGAIN if word == last else word) + END
        last = word


def word_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(kind, word, n) of each batch of (kind, text) rows."""
    for batch in batches:
        for kind, texts in batch.groupby("kind")["text"]:
            counts = pd.Series([w for t in texts for w in spelled(t.split())], dtype="str").value_counts()
            yield pd.DataFrame({"kind": kind, "word": counts.index.astype(str), "n": counts.to_numpy("int64")})


def discount(count: Column) -> Column:
    """Modified Kneser-Ney takes off one of three discounts, by count."""
    return F.when(count == 1, F.col("d1")).when(count == 2, F.col("d2")).otherwise(F.col("d3"))


def fit(texts: DataFrame, work: WorkFolder, order: int = ORDER) -> DataFrame:
    """Fit one interpolated modified Kneser-Ney model per ``kind`` on (kind, text) rows.

    Counts, continuation counts and context sums are aggregates over n-grams,
    joined on their hashed shards.  Returns (kind, gram, logp, backoff): the log
    probability of the gram's last character after the others, and the log
    weight that the gram, as a context, leaves to shorter contexts.
    """
    words = texts.select("kind", "text").mapInPandas(word_counts, "kind string, word string, n long")
    words = work.write(words.groupBy("kind", "word").agg(F.sum("n").alias("n")), "training_words")
    ends = F.sequence(F.lit(2), F.length("word"))
    grams = F.transform(ends, lambda i: F.substring(
        F.col("word"), F.greatest(F.lit(1), i - (order - 1)), F.least(i, F.lit(order))))
    seen = work.write(
        words.select("kind", "n", F.explode(grams).alias("gram")).groupBy("kind", "gram").agg(F.sum("n").alias("c")),
        "grams")
    tables, longer = {}, None
    for size in range(order, 0, -1):
        counts = seen.where(F.length("gram") == size)
        if longer is not None:  # how many different characters come before the gram
            before = longer.groupBy("kind", F.expr("substring(gram, 2)").alias("gram")).agg(F.count(F.lit(1)).alias("c"))
            counts = counts.unionByName(before)
        longer = tables[size] = work.write(counts, f"counts_{size}")
    symbols = tables[1].groupBy("kind").agg((F.count(F.lit(1)) + 1).alias("symbols"))
    model = symbols.select("kind", F.lit("").alias("gram"), (1.0 / F.col("symbols")).alias("p"))
    parts = []
    for size in range(1, order + 1):
        c = F.col("c")
        of = tables[size].groupBy("kind").agg(*[F.count_if(c == i).alias(f"n{i}") for i in range(1, 5)])
        y = F.col("n1") / F.greatest(F.lit(1), F.col("n1") + 2 * F.col("n2"))
        # Too few counts of counts give no estimate; half of the count is then taken off.
        d = {i: F.coalesce(F.greatest(F.lit(0.1), F.least(
            F.lit(i - 0.1), i - (i + 1) * y * F.try_divide(F.col(f"n{i + 1}"), F.col(f"n{i}")))), F.lit(i / 2))
             for i in (1, 2, 3)}
        rows = tables[size].join(F.broadcast(of.select("kind", *[d[i].alias(f"d{i}") for i in d])), "kind")
        rows = rows.select("kind", "gram", c.cast("double").alias("c"), discount(c).alias("off"),
                           F.expr("left(gram, length(gram) - 1)").alias("context"),
                           F.expr("substring(gram, 2)").alias("shorter"))
        contexts = rows.groupBy("kind", "context").agg(F.sum("c").alias("total"), F.sum("off").alias("left_over"))
        shorter = model.select("kind", F.col("gram").alias("shorter"), F.col("p").alias("lower"))
        model = work.write(
            rows.join(contexts, ["kind", "context"]).join(shorter, ["kind", "shorter"]).select(
                "kind", "gram",
                ((F.col("c") - F.col("off") + F.col("left_over") * F.col("lower")) / F.col("total")).alias("p")),
            f"model_{size}")
        parts.append(model.select("kind", "gram", F.log("p").alias("logp"), F.lit(None).cast("double").alias("backoff")))
        parts.append(contexts.select("kind", F.col("context").alias("gram"), F.lit(None).cast("double").alias("logp"),
                                     F.log(F.col("left_over") / F.col("total")).alias("backoff")))
    both = parts[0]
    for part in parts[1:]:
        both = both.unionByName(part)
    return work.write(both.groupBy("kind", "gram").agg(F.max("logp").alias("logp"), F.max("backoff").alias("backoff")),
                      "model")


class Speller:
    """A fitted model as lookup tables: the log probability of a word's characters."""

    def __init__(self, logp: dict[str, float], backoff: dict[str, float], order: int = ORDER):
        self.logp, self.backoff, self.order = logp, backoff, order
        self.unseen = min((p for g, p in logp.items() if len(g) == 1), default=0.0) - math.log(2)

    def __call__(self, word: str) -> float:
        total, logp, backoff = 0.0, self.logp, self.backoff
        for i in range(1, len(word)):
            gram = word[max(0, i - self.order + 1):i + 1]
            while gram and gram not in logp:
                total += backoff.get(gram[:-1], 0.0)
                gram = gram[1:]
            total += logp[gram] if gram else self.unseen
        return total


def spellers(model: pa.Table, order: int = ORDER) -> dict[str, Speller]:
    """The models as lookup tables."""
    out = {}
    for kind in model["kind"].unique().to_pylist():
        part = model.filter(pc.equal(model["kind"], kind))
        tables = [part.filter(pc.is_valid(part[c])).select(["gram", c]) for c in ("logp", "backoff")]
        out[kind] = Speller(*[dict(zip(t[0].to_pylist(), t[1].to_pylist())) for t in tables], order)
    return out


def scorer(spark: SparkSession, model: pa.Table):
    """A column function from text to (surprisal, symbols, suspicion).

    Surprisal is the negative log probability of the text's words under the
    trusted model.  Suspicion is the largest log-likelihood ratio, over the
    words, of the rejected text's model against the trusted one: one telling
    word is enough, however long the document.
    """
    # Bounded by the labelled sample; only the executors build lookup tables from it.
    shared = spark.sparkContext.broadcast(model)

    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        models = spellers(shared.value)
        trusted, rejected = (models.get(k, Speller({}, {})) for k in ("trusted", "rejected"))
        known: dict[str, tuple[float, float]] = {}
        for texts in batches:
            rows = []
            for text in texts:
                logp, symbols, worst = 0.0, 0, 0.0
                for word in spelled((text or "").split()):
                    pair = known.get(word)
                    if pair is None:
                        if len(known) >= REMEMBERED:
                            known.clear()
                        plain = trusted(word)
                        pair = known[word] = (plain, rejected(word) - plain)
                    logp += pair[0]
                    symbols += len(word) - 1
                    worst = max(worst, pair[1])
                rows.append((-logp, symbols, worst))
            yield pd.DataFrame(rows, columns=["surprisal", "symbols", "suspicion"])

    scored.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    # Nondeterministic to the optimizer, so that a filter on the scores does not compute them twice.
    return F.pandas_udf(scored, "surprisal double, symbols long, suspicion double").asNondeterministic()


def classify(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, quantile: float = QUANTILE) -> DataFrame:
    """Score every document and decide whether to keep it.

    ``docs`` has doc_id, text and lang; ``labels`` has doc_id, quality and toxic
    (1 or 0).  Text is trusted when every label of it has quality 1 and toxic 0.
    The models are fitted on at most ``sample`` labelled documents per class,
    taken from all languages in turn, so that small ones are well represented.
    All trusted documents that were not fitted on, at least about half, set the
    quantiles that perplexity and suspicion may reach in their language.
    Languages with fewer than 100 of those share one threshold.

    Returns the struct ``document`` with all columns of ``docs``, and
    ``perplexity``, ``suspicion`` and ``kept``.  Null and empty texts are kept,
    since nothing speaks against them; without labels of both classes every
    document is kept.
    """
    work = WorkFolder(docs.sparkSession, "quality")
    language = F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("language")
    trusted = (F.col("quality") == 1) & (F.col("toxic") == 0)
    labelled = labels.where("doc_id is not null and quality is not null and toxic is not null").groupBy(
        F.col("doc_id").alias("labelled_id")).agg(F.when(F.min(trusted), "trusted").otherwise("rejected").alias("kind"))
    fitting = docs.where("text is not null").select("doc_id", language).join(
        labelled, F.col("doc_id") == F.col("labelled_id")).select(
        "labelled_id", "kind", "language", F.xxhash64("labelled_id").alias("hashed")).where(
        "kind = 'rejected' or hashed % 2 = 0")
    order = ["hashed", "labelled_id"]
    chosen = top_k(top_k(fitting, sample, ["kind", "language"], order, "turn"), sample, ["kind"], ["turn", *order], "place")
    # At most 2 * sample rows, so they may be broadcast.
    chosen = work.write(chosen.select("labelled_id", "kind").distinct(), "chosen")
    texts = docs.select("doc_id", "text").where("text is not null").join(
        F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id")).select("text", "kind")
    model = fit(work.write(texts, "sample"), work).toArrow()
    if len(model["kind"].unique()) < 2:
        return docs.select(F.struct("*").alias("document"), F.lit(None).cast("double").alias("perplexity"),
                           F.lit(None).cast("double").alias("suspicion"), F.lit(True).alias("kept"))
    # Scored once, for the limits and the result.
    scored = work.write(docs.select(F.struct("*").alias("document"), language,
                                    scorer(docs.sparkSession, model)(docs["text"]).alias("s")), "scored")
    measured = scored.where("document.text is not null").select(F.col("document.doc_id").alias("labelled_id"), "language", "s")
    measured = measured.join(labelled.where("kind = 'trusted'"), "labelled_id").join(
        F.broadcast(chosen), "labelled_id", "left_anti").select("language", "s")
    measured = work.write(measured, "measured")
    typical = measured.agg(F.try_divide(F.sum("s.surprisal"), F.sum("s.symbols"))).first()[0] or 0.0
    # A short text says little about itself, so it counts as if it began with typical text.
    perplexity = F.exp(F.least(F.lit(700.0), (F.col("s.surprisal") + PRIOR * typical) / (F.col("s.symbols") + PRIOR)))
    bounds = [(ALLOWANCE * F.percentile_approx(perplexity, quantile, ACCURACY)).alias("most_perplexity"),
              (MARGIN * F.percentile_approx("s.suspicion", SUSPICION_QUANTILE, ACCURACY)).alias("most_suspicion")]
    common = measured.agg(*bounds).first()
    own = measured.groupBy("language").agg(F.count(F.lit(1)).alias("n"), *bounds).where("n >= 100").drop("n")
    limit = {name: F.coalesce(F.col(name), F.lit(common[name]), F.lit(math.inf)) for name in
             ("most_perplexity", "most_suspicion")}
    return lookup_join(scored, work.write(own, "limits"), ["language"], "left").select(
        "document", perplexity.alias("perplexity"), F.col("s.suspicion").alias("suspicion"),
        ((perplexity <= limit["most_perplexity"]) & (F.col("s.suspicion") <= limit["most_suspicion"])).alias("kept"))


def quality_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that pass the quality classifier, with their scores."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    return classify(documents(spark, tables_dir), labels).where("kept").select(
        "document.doc_id", "document.lang", "document.source", "perplexity", "suspicion")
