"""A training corpus in five stages: from raw documents to token ids.

Each stage takes (spark, docs, root), where ``docs`` is what the stage before it kept and
``root`` the folder of the labels and benchmark tables. ``run`` writes the result of each stage
to the shared folder and reads it again as the next one's input. Stages return rows for what
they keep: documents with null or empty text pass all stages and end as empty token lists, and
an empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm import byte_bpe, contamination, simhash, surrogates, toxicity
from lakeloom.llm.queries import surrogate_key, vocabulary
from lakeloom.llm.storage import materialize, read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _recount(docs: DataFrame) -> DataFrame:
    """Keep ``n_chars`` in step with the text."""
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents below the toxicity threshold of their language."""
    return toxicity.classify(docs, read_table(spark, root, "labels")).where(~F.col("is_toxic")).select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate class.

    Documents without an id cannot be told apart and are kept; repeated rows of an id become one.
    """
    classes = simhash.near_duplicates(docs.where(F.col("doc_id").isNotNull()), shingle=4, distance=4)
    copies = materialize(classes.where("component_id != doc_id").select("doc_id").distinct(), "copies")
    left = docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
    return left.where(F.col("doc_id").isNotNull()).dropDuplicates(["doc_id"]).union(left.where(F.col("doc_id").isNull()))


def remove_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without benchmark passages; those that are mostly benchmark text go whole."""
    found = contamination.find_passages(docs, read_table(spark, root, "benchmark"))
    return _recount(contamination.remove_passages(found)).select(*docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with surrogates for personal data."""
    return _recount(surrogates.replace_personal_data(docs, surrogate_key(spark))).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with their token ids instead of their text."""
    encoded = byte_bpe.encode(docs, vocabulary())
    return encoded.select(*[c for c in docs.columns if c != "text"], F.size("token_ids").alias("n_tokens"), "token_ids")


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_copy),
    ("benchmark_decontamination", remove_benchmark),
    ("personal_data", replace_personal_data),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table below ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name)
    return docs
