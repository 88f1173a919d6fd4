"""The streaming jobs: pair counts, record dedup, live collocations, arrival windows and upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordbond.operators import records as R
from wordbond.operators import scoring as S
from wordbond.operators.joins import checked_broadcast
from wordbond.operators.ordering import number_rows
from wordbond.plans import core
from wordbond.plans.runs import DEFAULT_ARGS, parse_run_args
from wordbond.session import new_work_dir, path_exists
from wordbond.streaming.sources import line_stream, run_to_end

KEY = ["corpus", "decade", "w1", "w2"]


def _trigger(writer, once: bool):
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")


def _versions(spark: SparkSession, folder: str, column: str = "batch_id") -> DataFrame | None:
    return spark.read.parquet(folder) if path_exists(spark, folder) else None


def latest_per_key(changes: DataFrame, key: list[str], order: str = "batch_id") -> DataFrame:
    """The newest row of every key in a change log (one partial aggregate per key)."""
    cols = [c for c in changes.columns if c not in key and c != order]
    latest = changes.groupBy(*key).agg(F.max_by(F.struct(*cols), order).alias("_r"))
    return latest.select(*key, "_r.*")


def stream_pair_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       once: bool = True) -> DataFrame:
    """Per (corpus, decade, w1, w2) counts of both corpora, kept current while lines stream in.

    The running sums live in the streaming state store (checkpointed).  Each
    micro-batch appends the keys it changed to a change log (one folder per
    batch, rewritten whole if the batch is replayed), so a restart neither
    loses nor double-counts lines; the counts table is the newest row per key.
    Malformed lines go to their own quarantine table.
    """
    out_dir = out_dir or new_work_dir(spark, "stream-counts")
    parsed = R.parse_lines(line_stream(spark, tables_dir))
    quarantine = (R.malformed(parsed).select("source_file", "rec_key", "arrived_at", "corpus", "value", "reason")
                  .writeStream.format("parquet").option("path", f"{out_dir}/quarantine")
                  .option("checkpointLocation", f"{out_dir}/_checkpoints/quarantine"))
    q1 = _trigger(quarantine, once).start()
    records = R.clean_pairs(R.well_formed(parsed), keep_cols=["corpus"])
    counts = records.groupBy(*KEY).agg(F.sum("occurrences").alias("c12"), F.count(F.lit(1)).alias("n_records"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{out_dir}/changes/batch_id={batch_id}")

    q2 = _trigger(counts.writeStream.outputMode("update").foreachBatch(publish)
                  .option("checkpointLocation", f"{out_dir}/_checkpoints/counts"), once).start()
    if not once:
        return spark.createDataFrame([], "corpus string, decade int, w1 string, w2 string, c12 bigint, n_records bigint")
    run_to_end(q1)
    run_to_end(q2)
    return current_pair_counts(spark, out_dir)


def current_pair_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The counts table as of the last finished micro-batch."""
    changes = _versions(spark, f"{out_dir}/changes")
    if changes is None:
        return spark.createDataFrame([], "corpus string, decade int, w1 string, w2 string, c12 bigint, n_records bigint")
    return latest_per_key(changes, KEY).select(*KEY, "c12", "n_records")


def stream_dedup_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       once: bool = True) -> DataFrame:
    """Each shard record (source_file, rec_key) passed on once: its earliest-arriving copy.

    Within a micro-batch the copies of a record are merged by a partial
    aggregate keeping the least ``arrived_at``; the keys passed on by earlier
    batches (folders ``seen/batch_id<N``) are removed by an anti-join.  A
    replayed batch rewrites its own folders and ignores its own keys, so a
    record is emitted at most once, also after a restart.
    """
    out_dir = out_dir or new_work_dir(spark, "stream-dedup")
    key = ["source_file", "rec_key"]

    def publish(batch: DataFrame, batch_id: int) -> None:
        first = batch.groupBy(*key).agg(F.min_by(F.struct("corpus", "value", "arrived_at"), "arrived_at").alias("r"))
        first = first.select(*key, "r.*")
        seen_dir = f"{out_dir}/seen"
        if path_exists(spark, seen_dir):
            seen = spark.read.parquet(seen_dir).where(F.col("batch_id") < batch_id).select(*key)
            first = first.join(seen, key, "left_anti")
        first = first.persist()
        first.write.mode("overwrite").parquet(f"{out_dir}/records/batch_id={batch_id}")
        first.select(*key).write.mode("overwrite").parquet(f"{seen_dir}/batch_id={batch_id}")
        first.unpersist()

    q = _trigger(line_stream(spark, tables_dir).writeStream.foreachBatch(publish)
                 .option("checkpointLocation", f"{out_dir}/_checkpoints/dedup"), once).start()
    if once:
        run_to_end(q)
    records = _versions(spark, f"{out_dir}/records")
    if records is None:
        return spark.createDataFrame([], "source_file string, rec_key bigint, corpus string, value string, "
                                         "arrived_at timestamp")
    return records.select(*key, "corpus", "value", "arrived_at")


def stream_collocations(spark: SparkSession, tables_dir: str, min_pmi: str = DEFAULT_ARGS[0],
                        rel_min_pmi: str = DEFAULT_ARGS[1], lang: str = DEFAULT_ARGS[2],
                        stop_flag: str = DEFAULT_ARGS[3], out_dir: str | None = None, once: bool = True) -> DataFrame:
    """A corpus's collocations republished after every micro-batch, from checkpointed pair counts.

    Raw lines are read once: their pair counts live in the state store, and
    each micro-batch re-scores the current counts (every new record moves its
    decade's totals, so a decade's scores all change) and publishes the
    result as that batch's version.
    """
    run = parse_run_args((min_pmi, rel_min_pmi, lang, stop_flag))
    out_dir = out_dir or new_work_dir(spark, f"stream-colloc-{run.lang}")
    lines = line_stream(spark, tables_dir).where(F.col("corpus") == run.lang)
    records = core.clean_records(lines)
    if run.remove_stop_words:
        records = R.drop_stop_pairs(records, R.stop_list(core.clean_stop_table(spark, tables_dir), core.STOP_LIST_LANG))
    counts = records.groupBy("decade", "w1", "w2").agg(F.sum("occurrences").alias("c12"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        stats = core.pair_statistics(batch.select("decade", "w1", "w2", F.col("c12").alias("occurrences")))
        rel = core.relative(core.scores(stats))
        passing = S.threshold(rel, run.min_pmi, run.rel_min_pmi).select("decade", "w1", "w2", "pmi", "rel_pmi")
        numbered = number_rows(passing, core.result_order())
        numbered.write.mode("overwrite").parquet(f"{out_dir}/result/batch_id={batch_id}")
        # An empty result leaves no row behind, so the newest batch is recorded on its own.
        spark.range(batch_id, batch_id + 1).write.mode("append").parquet(f"{out_dir}/published")
        for cached in (numbered, stats):
            cached.unpersist()

    q = _trigger(counts.writeStream.outputMode("complete").foreachBatch(publish)
                 .option("checkpointLocation", f"{out_dir}/_checkpoints/counts"), once).start()
    if once:
        run_to_end(q)
    return published_collocations(spark, out_dir)


def published_collocations(spark: SparkSession, out_dir: str) -> DataFrame:
    """The result version of the latest finished micro-batch."""
    folder = f"{out_dir}/result"
    if not path_exists(spark, folder):
        return spark.createDataFrame([], "decade int, w1 string, w2 string, pmi double, rel_pmi double, "
                                         "position bigint")
    versions = spark.read.parquet(folder)
    last = spark.read.parquet(f"{out_dir}/published").agg(F.max("id")).first()[0]
    return versions.where(F.col("batch_id") == last).drop("batch_id")


def stream_arrival_windows(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           once: bool = True) -> DataFrame:
    """Lines, malformed lines and usable lines per corpus per hour of arrival.

    Event time is ``arrived_at`` with a one-hour watermark; a window is
    appended once, when the watermark passes its end, to a file sink whose
    commit log makes a restart emit no window twice.
    """
    out_dir = out_dir or new_work_dir(spark, "stream-windows")
    parsed = R.parse_lines(line_stream(spark, tables_dir))
    usable = R.split_pair(parsed.withColumn("ngram", F.coalesce("ngram", F.lit(""))))
    kept = F.col("reason").isNull() & R.valid_pair()
    windows = (usable.withWatermark("arrived_at", "1 hour")
               .groupBy("corpus", F.window("arrived_at", "1 hour").alias("w"))
               .agg(F.count(F.lit(1)).alias("lines"),
                    F.count(F.when(F.col("reason").isNotNull(), 1)).alias("malformed"),
                    F.count(F.when(kept, 1)).alias("kept"))
               .select("corpus", F.col("w.start").alias("window_start"), "lines", "malformed", "kept"))
    q = _trigger(windows.writeStream.outputMode("append").format("parquet").option("path", f"{out_dir}/windows")
                 .option("checkpointLocation", f"{out_dir}/_checkpoints/windows"), once).start()
    if once:
        run_to_end(q)
    return spark.read.schema("corpus string, window_start timestamp, lines bigint, malformed bigint, kept bigint") \
        .parquet(f"{out_dir}/windows")


def upsert_pair_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       once: bool = True) -> DataFrame:
    """Merge file deliveries into a persistent pair-count table, skipping files merged before.

    A delivery is the rows of one (source_file, arrived_at).  Per micro-batch:
    the earliest delivery of each file not yet in the merged-files table is
    taken, and so are further parts of a delivery merged before; its records are
    counted once per rec_key, and the counts upserted by key (c12 and n_records added, last_merged the latest delivery time) into
    a new table version.  A replayed batch rebuilds its version from the
    previous one, so re-merging is a no-op.
    """
    out_dir = out_dir or new_work_dir(spark, "upsert")

    def merge(batch: DataFrame, batch_id: int) -> None:
        files_dir, table_dir = f"{out_dir}/merged_files", f"{out_dir}/counts"
        deliveries = batch.groupBy("source_file").agg(F.min("arrived_at").alias("arrived_at"))
        done = None
        if path_exists(spark, files_dir):
            done = spark.read.parquet(files_dir).where(F.col("batch_id") < batch_id)
            merged_before = done.groupBy("source_file").agg(F.min("arrived_at").alias("merged_at"))
            deliveries = deliveries.join(merged_before, "source_file", "left").select(
                "source_file", F.coalesce("merged_at", "arrived_at").alias("arrived_at"))
        deliveries = deliveries.persist()
        rows = batch.join(checked_broadcast(deliveries), ["source_file", "arrived_at"], "left_semi") \
            .dropDuplicates(["source_file", "arrived_at", "rec_key"])
        if done is not None:
            rows = rows.join(done.select("source_file", "rec_key"), ["source_file", "rec_key"], "left_anti")
        rows = rows.persist()
        records = core.clean_records(rows, keep_cols=["corpus", "arrived_at"])
        delta = records.groupBy(*KEY).agg(F.sum("occurrences").alias("c12"), F.count(F.lit(1)).alias("n_records"),
                                          F.max("arrived_at").alias("last_merged"))
        previous = None
        if path_exists(spark, table_dir):
            versions = spark.read.parquet(table_dir).where(F.col("version") < batch_id)
            last = versions.agg(F.max("version")).first()[0]
            if last is not None:
                previous = versions.where(F.col("version") == last).drop("version")
        if previous is None:
            merged = delta
        else:
            j = previous.alias("p").join(delta.alias("d"), KEY, "full_outer")
            merged = j.select(*KEY,
                              (F.coalesce("p.c12", F.lit(0)) + F.coalesce("d.c12", F.lit(0))).alias("c12"),
                              (F.coalesce("p.n_records", F.lit(0)) + F.coalesce("d.n_records", F.lit(0))).alias(
                                  "n_records"),
                              F.greatest("d.last_merged", "p.last_merged").alias("last_merged"))
        merged.write.mode("overwrite").parquet(f"{table_dir}/version={batch_id}")
        rows.select("source_file", "arrived_at", "rec_key").write.mode("overwrite").parquet(
            f"{files_dir}/batch_id={batch_id}")
        rows.unpersist()
        deliveries.unpersist()

    q = _trigger(line_stream(spark, tables_dir).writeStream.foreachBatch(merge)
                 .option("checkpointLocation", f"{out_dir}/_checkpoints/upsert"), once).start()
    if once:
        run_to_end(q)
    return current_upserted_counts(spark, out_dir)


def current_upserted_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    table_dir = f"{out_dir}/counts"
    if not path_exists(spark, table_dir):
        return spark.createDataFrame([], "corpus string, decade int, w1 string, w2 string, c12 bigint, "
                                         "n_records bigint, last_merged timestamp")
    versions = spark.read.parquet(table_dir)
    last = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == last).drop("version")
