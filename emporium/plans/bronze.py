"""Bronze: raw landing records in an append-only envelope, with audit tables.

A bronze row keeps a landing record exactly as it arrived: its non-null
fields as a compact JSON object (``payload``), the SHA-256 of that text,
the landing file and its time, and when it was loaded. Loading is by whole
file and resumable: files already complete in bronze are skipped, so a
rerun or a resume after a stop adds nothing twice. Each append is one Spark
write job, whose output is committed all at once, so a file is either in
bronze whole or not at all.

Everything here works on per-file summaries (one row per landing file) or
streams the records once; no step gathers a feed or a file in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.operators.keys import payload_json, sha256_hex, union_all
from emporium.session import work_root
from emporium.sources.feeds import FEEDS
from emporium.sources.landing import discover_files, file_headers, open_records, relative_path

BRONZE_SCHEMA = "feed string, source_file string, file_modified timestamp_ntz, payload string, checksum string, loaded_at timestamp_ntz"
LINEAGE_SCHEMA = (
    "lineage_id string, feed string, source_file string, file_modified timestamp_ntz, rows_loaded bigint, "
    "ingestion_status string, error_message string, ingestion_start timestamp_ntz, ingestion_end timestamp_ntz"
)


def _union(parts: Iterable[DataFrame]) -> DataFrame:
    return union_all(list(parts), allow_missing=True)


def now_ntz() -> Column:
    return F.localtimestamp()


def envelope(landing: DataFrame, feed: str, loaded_at: Column | None = None) -> DataFrame:
    """Wrap landing rows of one feed as bronze records."""
    payload = payload_json(FEEDS[feed].columns)
    return landing.select(
        F.lit(feed).alias("feed"),
        "source_file",
        F.col("file_modified").cast("timestamp_ntz").alias("file_modified"),
        payload.alias("payload"),
    ).withColumns({"checksum": sha256_hex(F.col("payload")), "loaded_at": loaded_at if loaded_at is not None else now_ntz()})


def landing_files(landing: DataFrame, feed: str) -> DataFrame:
    """One row per landing file: its time and row count (copies included)."""
    return landing.groupBy("source_file").agg(
        F.max("file_modified").cast("timestamp_ntz").alias("file_modified"), F.count(F.lit(1)).alias("rows_in_file")
    ).select(F.lit(feed).alias("feed"), "source_file", "file_modified", "rows_in_file")


def bronze_file_counts(bronze: DataFrame) -> DataFrame:
    return bronze.groupBy("feed", "source_file").agg(F.count(F.lit(1)).alias("rows_in_bronze"))


def pending_files(listing: DataFrame, bronze: DataFrame) -> DataFrame:
    """Landing files that bronze does not hold completely.

    ``listing`` has one row per (feed, source_file) with ``rows_in_file``;
    files never started show ``rows_in_bronze`` 0.
    """
    have = bronze_file_counts(bronze)
    return (
        listing.join(have, ["feed", "source_file"], "left")
        .withColumn("rows_in_bronze", F.coalesce("rows_in_bronze", F.lit(0).cast("bigint")))
        .where(F.col("rows_in_bronze") < F.col("rows_in_file"))
        .select("feed", "source_file", "file_modified", "rows_in_file", "rows_in_bronze")
    )


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:  # the folder does not exist before the first load
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def load_feeds(
    spark: SparkSession,
    feeds: dict[str, DataFrame],
    bronze_path: str,
    lineage_path: str,
    drift_path: str | None = None,
) -> DataFrame:
    """Append every landing file not yet complete in bronze; record lineage.

    ``feeds`` maps a feed name to its landing rows. Returns the lineage
    rows. A file that cannot be read or wrapped is reported ``FAILED`` with
    its error and does not stop the others (see :func:`_append_files`);
    each file's status compares what reached bronze with the listing.
    """
    started = spark.range(1).select(now_ntz().alias("t")).first()["t"]
    bronze = _read_or_empty(spark, bronze_path, BRONZE_SCHEMA)
    listing = _union([landing_files(df, name) for name, df in feeds.items()])
    todo = pending_files(listing, bronze)
    # The pending list (one row per file) is checkpointed so that it is not
    # re-derived from bronze after the append has changed it.
    work_root(spark)
    todo = todo.checkpoint(eager=True)
    todo_keys = todo.select("feed", "source_file")
    new_rows = _union(
        [envelope(df, name, F.lit(str(started)).cast("timestamp_ntz")).join(todo_keys.where(F.col("feed") == name).drop("feed"), "source_file", "left_semi") for name, df in feeds.items()]
    ).select("feed", "source_file", "file_modified", "payload", "checksum", "loaded_at")
    begun = todo.where("rows_in_bronze > 0").select("feed", "source_file")
    if not begun.isEmpty():
        new_rows = _missing_rows(new_rows, bronze.join(begun, ["feed", "source_file"], "left_semi"))
    errors = _append_files(new_rows, todo_keys, bronze_path)
    if drift_path is not None:
        drift = schema_drift(feeds)
        drift.write.mode("overwrite").parquet(drift_path)
    ended = spark.range(1).select(now_ntz().alias("t")).first()["t"]
    after = spark.read.schema(BRONZE_SCHEMA).parquet(bronze_path)
    lineage = file_lineage(listing.join(todo_keys, ["feed", "source_file"], "left_semi"), after, started, ended, errors)
    lineage.write.mode("append").parquet(lineage_path)
    return spark.read.schema(LINEAGE_SCHEMA).parquet(lineage_path)


def _missing_rows(rows: DataFrame, present: DataFrame) -> DataFrame:
    """``rows`` less those that bronze already holds, copy for copy."""
    key = ["feed", "source_file", "checksum"]
    held = present.groupBy(*key).agg(F.count(F.lit(1)).alias("_held")).checkpoint(eager=True)
    copies = rows.withColumn("_copy", F.row_number().over(Window.partitionBy(*key).orderBy("payload")))
    return copies.join(held, key, "left").where(F.col("_copy") > F.coalesce("_held", F.lit(0))).select(rows.columns)


def _append_files(rows: DataFrame, files: DataFrame, bronze_path: str) -> dict[tuple[str, str], str]:
    """Append the rows of pending files; a failing file does not stop the others.

    All files go in one write job first. If a job fails, nothing of it was
    committed, and its files are split in halves by a hash of their names
    until the failing ones are alone; those are left out and their errors
    returned. One bad file among a million costs some forty jobs.
    """
    place = F.xxhash64("source_file")
    errors: dict[tuple[str, str], str] = {}
    ranges = [(-(2**63), 2**63 - 1)]
    while ranges:
        low, high = ranges.pop()
        try:
            rows.where(place.between(low, high)).write.mode("append").partitionBy("feed").parquet(bronze_path)
        except Exception as err:
            found = files.where(place.between(low, high)).select("feed", "source_file").limit(2).collect()
            if not found:
                raise
            if len(found) == 1 or low == high:
                errors |= {(f["feed"], f["source_file"]): str(err).splitlines()[0][:500] for f in found}
            else:
                middle = (low + high) // 2
                ranges += [(middle + 1, high), (low, middle)]
    return errors


def file_lineage(listing: DataFrame, bronze: DataFrame, started, ended, errors: dict | None = None) -> DataFrame:
    """One audit row per file attempt: rows in bronze, status and times."""
    have = bronze_file_counts(bronze)
    j = listing.join(have, ["feed", "source_file"], "left").withColumn(
        "rows_loaded", F.coalesce("rows_in_bronze", F.lit(0).cast("bigint"))
    )
    status = (
        F.when(F.col("rows_loaded") >= F.col("rows_in_file"), "SUCCESS")
        .when(F.col("rows_loaded") > 0, "PARTIAL")
        .otherwise("FAILED")
    )
    reported = F.lit(None).cast("string")
    for (feed, source), message in (errors or {}).items():
        reported = F.when((F.col("feed") == feed) & (F.col("source_file") == source), F.lit(message)).otherwise(reported)
    error = (
        F.when(status == "SUCCESS", F.lit(None).cast("string"))
        .otherwise(F.coalesce(reported, F.format_string("loaded %d of %d rows", F.col("rows_loaded"), F.col("rows_in_file"))))
    )
    return j.select(
        F.substring(F.sha2(F.concat_ws("|", "feed", "source_file", F.lit(str(started))), 256), 1, 16).alias("lineage_id"),
        "feed", "source_file", "file_modified", "rows_loaded",
        status.alias("ingestion_status"), error.alias("error_message"),
        F.lit(started).cast("timestamp_ntz").alias("ingestion_start"),
        F.lit(ended).cast("timestamp_ntz").alias("ingestion_end"),
    )


def file_columns(landing: DataFrame, feed: str) -> DataFrame:
    """Per landing file: the sorted payload columns non-null in at least one row."""
    cols = FEEDS[feed].columns
    present = landing.groupBy("source_file").agg(
        F.max("file_modified").cast("timestamp_ntz").alias("file_modified"),
        *[F.max(F.col(c).isNotNull()).alias(c) for c in cols],
    )
    names = F.array_compact(F.array(*[F.when(F.col(c), F.lit(c)) for c in cols]))
    return present.select(F.lit(feed).alias("feed"), "source_file", "file_modified", F.array_sort(names).alias("columns"))


def _file_order() -> Window:
    """Files of one feed in landing order.

    Partitioned by feed over per-file summaries (one row per landing file,
    not per record), so a partition holds a feed's file list, never its data.
    """
    return Window.partitionBy("feed").orderBy("file_modified", "source_file")


def schema_drift(feeds: dict[str, DataFrame]) -> DataFrame:
    """Columns added or removed compared with each feed's previous file."""
    return column_changes(_union([file_columns(df, name) for name, df in feeds.items()]))


def column_changes(per_file: DataFrame) -> DataFrame:
    """The drift log of files given with their sorted ``columns``, declared or not."""
    j = per_file.withColumn("previous_columns", F.lag("columns").over(_file_order()))
    empty = F.array().cast("array<string>")
    added = F.array_sort(F.array_except("columns", F.coalesce("previous_columns", empty)))
    removed = F.array_sort(F.array_except(F.coalesce("previous_columns", empty), "columns"))
    kinds = F.array(
        F.when(F.col("previous_columns").isNull(), F.struct(F.lit("BASELINE").alias("drift_type"), F.col("columns").alias("changed_columns"))),
        F.when(F.col("previous_columns").isNotNull() & (F.size(added) > 0), F.struct(F.lit("ADDED").alias("drift_type"), added.alias("changed_columns"))),
        F.when(F.col("previous_columns").isNotNull() & (F.size(removed) > 0), F.struct(F.lit("REMOVED").alias("drift_type"), removed.alias("changed_columns"))),
    )
    out = j.select(
        "feed", "source_file", "file_modified",
        F.coalesce("previous_columns", empty).alias("previous_columns"),
        F.col("columns").alias("current_columns"),
        F.explode(F.array_compact(kinds)).alias("k"),
    )
    return out.select(
        "feed", "source_file", "file_modified", "k.drift_type", "k.changed_columns", "previous_columns",
        "current_columns", F.lit(False).alias("acknowledged"),
    )


def validate_load(bronze: DataFrame) -> DataFrame:
    """Per feed: rows, files, missing payloads, names and checksums, newest file."""
    g = bronze.groupBy("feed").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("source_file").alias("file_count"),
        F.count_if(F.col("payload").isNull()).alias("null_payload_count"),
        F.count_if(F.col("source_file").isNull()).alias("null_source_file_count"),
        F.count_if(F.col("checksum").isNull()).alias("null_checksum_count"),
        F.max("file_modified").alias("latest_file_modified"),
    )
    return g.withColumn(
        "is_valid", (F.col("row_count") > 0) & (F.col("null_payload_count") == 0) & (F.col("null_source_file_count") == 0)
    )


def profile(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per feed and payload column: nulls, null share, distinct values, lengths.

    The columns of every feed are unpivoted into (column, value) rows in one
    scan per feed and aggregated together; the exact distinct count is
    Spark's two-phase distinct aggregation on (feed, column, value).
    """
    parts = []
    for name, df in feeds.items():
        pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in FEEDS[name].columns]))
        parts.append(df.select(F.lit(name).alias("feed"), pairs.alias("p")).select("feed", "p.column_name", "p.value"))
    # Every landing row gives one value per column, so a column's rows are the feed's.
    out = _union(parts).groupBy("feed", "column_name").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("value").isNull()).alias("null_count"),
        F.count_distinct("value").alias("distinct_count"),
        F.min(F.char_length("value")).alias("min_length"),
        F.max(F.char_length("value")).alias("max_length"),
    )
    pct = F.when(F.col("total_rows") > 0, F.round(F.col("null_count").cast("decimal(38,10)") * 100 / F.col("total_rows"), 2)).otherwise(F.lit(0))
    return out.select(
        "feed", "column_name", "total_rows", "null_count", pct.cast("double").alias("null_pct"), "distinct_count",
        F.col("min_length").cast("int").alias("min_length"), F.col("max_length").cast("int").alias("max_length"),
    )


def expected_column_gaps(feeds: dict[str, DataFrame]) -> DataFrame:
    """Landing files lacking a column their feed's configuration expects."""
    parts = []
    for name, df in feeds.items():
        files = file_columns(df, name)
        expected = F.array(*[F.lit(c) for c in FEEDS[name].expected])
        parts.append(
            files.select("feed", "source_file", "file_modified", F.explode(F.array_except(expected, "columns")).alias("missing_column"))
        )
    return _union(parts)


def inventory(feeds: dict[str, DataFrame], patterns: dict[str, str] | None = None) -> DataFrame:
    """Landing files per feed whose name contains the feed's pattern."""
    parts = []
    for name, df in feeds.items():
        pattern = (patterns or {}).get(name, name)
        files = landing_files(df, name)
        last = F.element_at(F.split("source_file", "/"), -1)
        parts.append(
            files.where(last.contains(pattern)).select(
                "feed", "source_file", "file_modified", F.col("rows_in_file").alias("rows"),
                F.col("source_file").endswith("_resent.csv").alias("is_resent"),
            )
        )
    return _union(parts)


def split_batches(feeds: dict[str, DataFrame], n: int = 4, out_path: str | None = None) -> DataFrame:
    """Cut each feed's rows, in arrival order, into n contiguous batches.

    Files are numbered in (file_modified, source_file) order by a
    distributed running count over per-file sizes; a row's position is its
    file's offset plus its rank inside the file. Batches 1..n-1 hold
    floor(total / n) rows and batch n the rest. With ``out_path`` each batch
    is written to its own folder ``feed=<feed>/batch=<b>``.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    spark = next(iter(feeds.values())).sparkSession
    parts = []
    for name, df in feeds.items():
        cols = list(FEEDS[name].columns)
        files = landing_files(df, name)
        parts.append((name, df, cols, files))
    files = _union([p[3] for p in parts])
    before = _file_order().rowsBetween(Window.unboundedPreceding, -1)
    offs = files.select(
        "feed", "source_file",
        F.coalesce(F.sum("rows_in_file").over(before), F.lit(0)).alias("_file_offset"),
        F.sum("rows_in_file").over(Window.partitionBy("feed")).alias("_total"),
    )
    rows = []
    for name, df, cols, _ in parts:
        inside = Window.partitionBy("source_file").orderBy(*[F.col(c).asc_nulls_first() for c in cols])
        r = df.withColumn("_in_file", F.row_number().over(inside)).withColumn("feed", F.lit(name))
        r = r.join(offs.where(F.col("feed") == name).drop("feed"), "source_file")
        size = F.floor(F.col("_total") / n)
        pos0 = F.col("_file_offset") + F.col("_in_file") - 1
        batch = F.when(size == 0, F.lit(n)).otherwise(F.least(F.lit(n), F.floor(pos0 / size) + 1)).cast("int")
        r = r.withColumn("batch", batch)
        if out_path is not None:
            folder = f"{out_path}/feed={name}"
            r.select(*cols, "source_file", "file_modified", "batch").write.mode("overwrite").partitionBy("batch").parquet(folder)
            r = spark.read.parquet(folder).withColumn("feed", F.lit(name))
        rows.append(r.select("feed", "batch", "file_modified"))
    stats = _union(rows).groupBy("feed", "batch").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("file_modified").cast("timestamp_ntz").alias("first_file_modified"),
        F.max("file_modified").cast("timestamp_ntz").alias("last_file_modified"),
    )
    spine = spark.createDataFrame([(name, b) for name in feeds for b in range(1, n + 1)], "feed string, batch int")
    return spine.join(stats, ["feed", "batch"], "left").select(
        "feed", "batch", F.coalesce("row_count", F.lit(0).cast("bigint")).alias("row_count"), "first_file_modified", "last_file_modified"
    )


def landing_feeds(spark: SparkSession, root: str, names: Sequence[str] | None = None) -> dict[str, DataFrame]:
    from emporium.sources.feeds import read_feed

    return {name: read_feed(spark, root, name) for name in (names or FEEDS)}


def payload_rows(bronze_rows: DataFrame, feed: str) -> DataFrame:
    """Landing-shaped rows of one feed read back from bronze payloads.

    Each payload is parsed with the feed's all-text schema, so a field the
    record lacked comes back NULL and every value keeps its exact text; the
    result has the landing columns plus ``source_file`` and
    ``file_modified`` and can feed the silver builds directly.
    """
    schema = ", ".join(f"`{c}` string" for c in FEEDS[feed].columns)
    parsed = bronze_rows.where(F.col("feed") == feed).select(
        F.from_json("payload", schema).alias("_p"), "source_file", "file_modified", "checksum", "loaded_at"
    )
    return parsed.select(*[F.col(f"_p.{c}").alias(c) for c in FEEDS[feed].columns], "source_file", "file_modified", "checksum", "loaded_at")


OPEN_COLUMNS = ("feed", "source_file", "file_modified", "payload", "checksum", "loaded_at")


def load_open_csv(spark: SparkSession, folder: str, bronze_path: str, lineage_path: str, drift_path: str) -> DataFrame:
    """Append CSV landing files to bronze without knowing their columns; files loaded before are skipped.

    Files lie below ``folder/<feed>/``. Each line becomes a bronze record
    whose payload holds the fields it has, named by its own file's header, in
    that order. Columns that come and go are logged per file at
    ``drift_path``, and each file's outcome at ``lineage_path``. A file that
    cannot be read is reported ``FAILED`` and does not stop the others.
    Returns all bronze records.
    """
    started = spark.range(1).select(now_ntz().alias("t")).first()["t"]
    work_root(spark)
    feed = F.split("source_file", "/")[1].alias("feed")
    headers = file_headers(spark, folder).select(feed, "*").checkpoint()
    column_changes(headers.select("feed", "source_file", "file_modified", F.array_sort("names").alias("columns"))).write.mode("overwrite").parquet(drift_path)
    loaded = _read_or_empty(spark, bronze_path, BRONZE_SCHEMA).select("source_file").distinct()
    files = discover_files(spark, folder).select(relative_path(F.col("source_file"), folder).alias("source_file"), "file_modified")
    pending = files.join(loaded, "source_file", "left_anti").select(feed, "*").checkpoint()
    records = open_records(spark, folder, headers.select("source_file", "file_modified", "names").join(pending.select("source_file"), "source_file", "left_semi"))
    payload = F.to_json(F.map_from_arrays("names", "values"))
    rows = records.select(feed, "source_file", "file_modified", payload.alias("payload"))
    rows = rows.withColumns({"checksum": sha256_hex(F.col("payload")), "loaded_at": F.lit(str(started)).cast("timestamp_ntz")})
    errors = _append_files(rows.select(*OPEN_COLUMNS), pending, bronze_path)
    bronze = spark.read.schema(BRONZE_SCHEMA).parquet(bronze_path)
    ended = spark.range(1).select(now_ntz().alias("t")).first()["t"]
    # A file with a header alone is complete without rows.
    failed = F.array(*[F.lit(source) for _, source in errors]).cast("array<string>")
    expected = pending.withColumn("rows_in_file", F.array_contains(failed, F.col("source_file")).cast("long"))
    file_lineage(expected, bronze, started, ended, errors).write.mode("append").parquet(lineage_path)
    return bronze.select(*OPEN_COLUMNS)
