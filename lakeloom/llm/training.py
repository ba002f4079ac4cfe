"""A bounded labelled sample for models that are trained on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_remainder(key: str, modulus: int) -> Column:
    """crc32 of the key as text, modulo ``modulus``; a null key counts as the empty text."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit(""))) % modulus


def known_labels(labels: DataFrame, label: str, key: str) -> DataFrame:
    """One row (``key``, ``label``) for each labelled key; null keys and labels are left out."""
    return (labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
            .groupBy(F.col(key).alias("key")).agg(F.max(label).alias("label")))


def sampled_labels(labels: DataFrame, label: str, key: str, limit: int) -> DataFrame:
    """The first ``limit`` known labels in the order of a hash of their key."""
    return known_labels(labels, label, key).orderBy(F.xxhash64("key"), "key").limit(limit)


def labelled_texts(docs: DataFrame, chosen: DataFrame, key: str, text: str) -> tuple[list[str], list[int], list[str]]:
    """Whole texts, labels and languages of the documents in a bounded table (key, label).

    Null texts are left out; of repeated keys one row is used. ``chosen`` is small, so joining
    it moves no other text.
    """
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string")
    rows = (docs.where(F.col(text).isNotNull()).select(F.col(key).alias("key"), F.col(text).alias("text"), lang.alias("lang"))
            .join(F.broadcast(chosen), "key").toPandas().drop_duplicates("key").sort_values("key"))
    return rows["text"].tolist(), rows["label"].astype(int).tolist(), rows["lang"].tolist()


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, key: str, text: str, limit: int) -> tuple[list[str], list[int], list[str]]:
    """``labelled_texts`` of at most ``limit`` labels, taken in the order of a hash of their key.

    So the sample is the same on every run. Labels that are null are left out.
    """
    return labelled_texts(docs, sampled_labels(labels, label, key, limit), key, text)
