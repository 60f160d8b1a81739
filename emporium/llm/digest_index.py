"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest, one row per
distinct text ever seen. A batch is reduced to one row per digest, joined to
the index bucket by bucket without moving the index, and its new digests are
appended. A text held by a third of all rows therefore costs one row in
every step but the last, the join that tells each document its verdict;
there both sides are shuffled plainly, so that adaptive execution splits it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.common import free_names, stored, texts

#: Runs of white space other than one space; single spaces are already in normal form.
_RUNS = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def text_digest(text: Column) -> Column:
    """SHA-256 (lowercase hex) of a text after every run of white space became one space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), _RUNS, " ").cast("binary"), 256)


class DigestIndex:
    """A digest index below ``path``; made there if nothing is there yet."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark = spark
        self.buckets = buckets
        self.table = f"digest_index_{uuid.uuid4().hex[:12]}"
        spark.sql(
            f"CREATE TABLE {self.table} (digest STRING, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def add(self, docs: DataFrame) -> DataFrame:
        """Judge a batch of documents and add its new texts to the index.

        Returns one row per document: ``doc_id``, ``keep_id`` (the document
        that stands for this text: the one indexed earlier, else the smallest
        id of the batch), ``group_size`` (rows of the batch with this text),
        ``kept``, ``text_sha256`` and ``times`` (rows that share id and text with
        the first of their group). Of repeated rows with the same id and
        text one is kept. Null texts count as empty, null ids sort last.
        Further columns of ``docs`` are ignored.
        """
        rows = stored(
            texts(docs).select("doc_id", text_digest(F.col("text")).alias("digest"), F.monotonically_increasing_id().alias("row")),
            "digests",
        )
        per_id = rows.groupBy("digest", "doc_id").agg(F.min("row").alias("row"), F.count(F.lit(1)).alias("times"))
        first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row", "times"))
        batch = per_id.groupBy("digest").agg(first.alias("first"), F.sum("times").alias("group_size"))
        seen = self.spark.table(self.table)
        groups = stored(
            batch.join(seen.hint("merge"), "digest", "left").select(
                "digest", "group_size", F.col("keep_id").isNull().alias("is_new"), F.coalesce("keep_id", "first.doc_id").alias("keep_id"), "first.row", "first.times"
            ),
            "digest-groups",
        )
        fresh = groups.where("is_new").select("digest", "keep_id").join(seen.hint("merge"), "digest", "left_anti")
        fresh.repartition(self.buckets, "digest").write.insertInto(self.table)
        return rows.join(groups.withColumnRenamed("row", "first_row"), "digest").select(
            "doc_id",
            "keep_id",
            "group_size",
            (F.col("is_new") & (F.col("row") == F.col("first_row"))).alias("kept"),
            F.col("digest").alias("text_sha256"),
            "times",
        )

    def new_documents(self, docs: DataFrame) -> DataFrame:
        """``docs`` without those that ``add`` rejects, all columns as they were; treats odd rows as ``add`` does."""
        own, kept_id, kept_digest, times = free_names(docs, "own_digest", "kept_id", "kept_digest", "times")
        kept = self.add(docs).where("kept").select(F.col("doc_id").alias(kept_id), F.col("text_sha256").alias(kept_digest), F.col("times").alias(times))
        keyed = docs.withColumn(own, text_digest(docs["text"]))
        found = keyed.join(kept, (F.col(own) == F.col(kept_digest)) & F.col("doc_id").eqNullSafe(F.col(kept_id)))
        repeated = found.where(F.col(times) > 1).dropDuplicates([own])
        return found.where(F.col(times) == 1).unionByName(repeated).select(docs.columns)

    def close(self) -> None:
        """Take the index out of the session's catalog; its files stay, and another index can be opened on them."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.table}")
