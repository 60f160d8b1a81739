"""The corpus operators applied to the tables of a folder, one function per query.

``root`` holds ``documents`` (doc_id, text), ``labels`` (doc_id, quality,
toxic) and ``benchmark`` (item_id, text) as Parquet. Tokenizer files are
read from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporium.llm import benchmark_overlap as overlap
from emporium.llm import personal_data as personal
from emporium.llm.common import held_out, read_documents
from emporium.llm.digest_index import DigestIndex
from emporium.llm.fuzzy_passages import shared_passages
from emporium.llm.near_duplicates import near_duplicate_classes
from emporium.llm.packing import pack_documents
from emporium.llm.piece_ids import piece_ids
from emporium.llm.quality import quality_scores
from emporium.llm.repeated_text import without_repeats
from emporium.llm.token_counts import default_tokenizer, token_counts
from emporium.llm.toxicity import toxicity_scores
from emporium.session import run_folder


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_documents(spark, root)).drop("digest")


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once repeats of 100 bytes or more are gone."""
    return without_repeats(read_documents(spark, root))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain items of the benchmark."""
    return overlap.benchmark_overlap(read_documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Byte-level tokens of every document, and which are longer than 512."""
    return token_counts(read_documents(spark, root), default_tokenizer("byte_bpe_50k.json"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, and whether it was held out of the fit."""
    scores = quality_scores(read_documents(spark, root), spark.read.parquet(f"{root}/labels.parquet"))
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document."""
    return personal.span_report(personal.personal_data(read_documents(spark, root)))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which document stands for each text, after adding all to a new digest index."""
    index = DigestIndex(spark, run_folder(spark, "digest-index"))
    verdicts = index.add(read_documents(spark, root)).drop("times")
    index.close()
    return verdicts


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages that documents share with earlier ones, small changes included."""
    return shared_passages(read_documents(spark, root))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, and whether it was held out of the fit."""
    scores = toxicity_scores(read_documents(spark, root), spark.read.parquet(f"{root}/labels.parquet"))
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack_documents(read_documents(spark, root), default_tokenizer("word_bpe_49k.json"))


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """SentencePiece ids of every document, and what they decode to."""
    return piece_ids(read_documents(spark, root), default_tokenizer("piece_bpe_32k.model"))
