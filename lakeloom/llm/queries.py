"""Each corpus operator over the tables below ``root``; every function takes (spark, root)."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm import archives, byte_bpe, contamination, page_text, quality_model, quality_votes, repeats, search, simhash, surrogates, token_counts, toxicity
from lakeloom.llm.storage import materialize, read_table
from lakeloom.llm.training import key_remainder

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: Setting of the session that holds the secret key of the surrogates.
SURROGATE_KEY = "spark.lakeloom.surrogateKey"


def vocabulary(folder: str | None = None) -> dict[bytes, int]:
    """Ranks of the multilingual byte-level vocabulary; ``folder`` defaults to TOKENIZER_DIR."""
    return byte_bpe.read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY))


def surrogate_key(spark: SparkSession) -> str:
    """The session's key for surrogates. Without one every run draws its own, which nobody can guess later."""
    return spark.conf.get(SURROGATE_KEY, None) or secrets.token_hex(32)


def run_section_token_counts(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: tokens of the whole text, and of each line with its byte range."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return token_counts.count_section_tokens(docs, vocabulary(tokenizer_dir))


def run_page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Per page: its main text and the text's length in code points."""
    pages = page_text.extract_text(read_table(spark, root, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def run_toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per document: toxicity score, the fixed cut at 0.3, and the verdict at its language's threshold."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = key_remainder("doc_id", 4) == 2
    scored = toxicity.classify(docs.select("doc_id", "text", "lang"), labels.where(~held_out), keep_text=False)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.3).cast("int").alias("predicted"), "is_toxic")


def run_quality_votes(spark: SparkSession, root: str) -> DataFrame:
    """Per document: text measures, the base rule, and the verdict of the weighted votes."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    measured = materialize(quality_votes.measure(docs).drop("text"), "measures")
    judged, _ = quality_votes.judge(measured)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select("doc_id", *quality_votes.MEASURES, failed.alias("base_failed"), (~failed & F.col("is_good")).alias("kept"), "quality_probability")


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Per document: SimHash fingerprint and the smallest document id of its class."""
    found = simhash.near_duplicates(read_table(spark, root, "documents"), shingle=4, distance=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def run_web_archives(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages into archives and return what their records say, read back by range."""
    written = archives.write_archives(read_table(spark, root, "pages"))
    return archives.read_records(archives.list_records(written)).drop("url", "payload")


def run_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document: words, words inside benchmark windows, and the items these belong to."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = contamination.find_passages(docs, read_table(spark, root, "benchmark"))
    items = F.sha2(F.array_join("item_ids", ","), 256)
    return found.select("doc_id", "n_words", contamination.n_hit().alias("n_hit"), F.size("item_ids").cast("bigint").alias("n_items"),
                        items.alias("items_sha256"), (F.size("hit_spans") > 0).alias("contaminated"))


def run_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per document: calibrated quality score and the cut at 0.5."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = key_remainder("doc_id", 3) == 1
    scored = quality_model.score(docs.select("doc_id", "text"), quality_model.train(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"), (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))


def run_personal_data_surrogates(spark: SparkSession, root: str, key: str | None = None) -> DataFrame:
    """Per document: the text with personal data replaced, and the number of replacements."""
    return surrogates.replace_personal_data(read_table(spark, root, "documents").select("doc_id", "text"), key or surrogate_key(spark))


def run_byte_bpe_round_trip(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: number and digest of its token ids, and digest of the bytes decoded from them."""
    return byte_bpe.round_trip(read_table(spark, root, "documents"), vocabulary(tokenizer_dir))


def run_ranked_search(spark: SparkSession, root: str) -> DataFrame:
    """Per benchmark item: the ten documents that match its terms best."""
    return search.search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def run_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document: words, those in passages of 50 words that an earlier document has, and a digest of the rest."""
    left = repeats.remove_repeats(read_table(spark, root, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
