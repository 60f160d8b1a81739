"""From raw documents to packed training sequences, in stages.

Each stage takes what the one before kept, decides about every document and
returns the documents that stay; the last packs them. ``run`` writes each
stage's result to the shared work folder and reads it back, so a lost
executor costs at most the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.benchmark_overlap import benchmark_overlap
from emporium.llm.common import free_names, read_documents, stored
from emporium.llm.digest_index import DigestIndex
from emporium.llm.near_duplicates import one_of_each_class
from emporium.llm.packing import pack_documents
from emporium.llm.token_counts import default_tokenizer
from emporium.llm.toxicity import fit_toxicity, toxicity
from emporium.session import run_folder

#: Documents at least this likely to be toxic are rejected.
TOXIC = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that are likely toxic go; null and empty ones stay."""
    model = fit_toxicity(docs, spark.read.parquet(f"{root}/labels.parquet"))
    (score,) = free_names(docs, "toxicity")
    return toxicity(docs, model, score).where(F.col(score) < TOXIC).drop(score)


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each text stays, white space aside: that of the smallest id. Null counts as empty."""
    index = DigestIndex(spark, run_folder(spark, "digest-index"))
    kept = index.new_documents(docs)
    index.close()
    return kept


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies stays: that of the smallest id."""
    return one_of_each_class(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that contain benchmark items go; of those that share an id with one, all."""
    leaks = benchmark_overlap(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents' tokens in sequences of 4096; longer documents are cut into pieces, empty ones are an end token alone."""
    return pack_documents(docs, default_tokenizer("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of a folder; returns the packed pieces."""
    docs = read_documents(spark, root)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name)
    return docs
