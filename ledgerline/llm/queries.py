"""Jobs over a folder of tables: each reads whole tables and returns one row for each of their rows."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.features import text_features
from ledgerline.llm.hilbert import assign_shards
from ledgerline.llm.hosts import judge_addresses
from ledgerline.llm.infill import fill_in_middle, restore_text
from ledgerline.llm.jaccard import near_duplicates
from ledgerline.llm.languages import LanguageModel, identify_languages
from ledgerline.llm.lattice import lattice_scores
from ledgerline.llm.mixing import DomainModel, mix_documents
from ledgerline.llm.neighbours import near_vectors
from ledgerline.llm.personal import KINDS, find_personal_data, learn_spans, span_list
from ledgerline.llm.phrase_index import find_benchmark
from ledgerline.llm.quality import fit_quality, score_quality
from ledgerline.llm.repeats import remove_repeats
from ledgerline.sources.staging import stage

PIECE_MODEL = "piece_bpe_32k.model"
SHARDS = 16
#: A text is called good from this score on.
GOOD_QUALITY = 0.3
ADDRESS_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
UNWANTED_WORDS = ("ads", "adult", "bets", "casino", "pills", "spam")
DOMAIN_WEIGHTS = {"sound": 0.9, "poor": 0.07, "toxic": 0.03}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _held_out(parts: int, part: int) -> Column:
    """Whether the checksum of the document's number falls into the part kept for testing."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def domain_label() -> Column:
    """The mixing domain of a row of `labels`: toxic, else poor or sound by its quality."""
    return F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "sound")


def text_likelihood(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Probability of every document under the subword lattice, with a seventh held out from learning."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = _held_out(7, 2)
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    scores = lattice_scores(documents, ~held_out, model, kind="lang")
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 20 words that stand earlier in the corpus."""
    kept = remove_repeats(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages of ten words in every document."""
    found = find_benchmark(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "near_items")


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class of every document and its number of links."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def embedding_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class of every embedding and its number of links."""
    return near_vectors(read_table(spark, tables_dir, "embeddings"))


def domain_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often to use every document so that sound, poor and toxic text reach their shares."""
    documents = read_table(spark, tables_dir, "documents")
    model = DomainModel.fit(documents, read_table(spark, tables_dir, "labels"), domain_label())
    return mix_documents(documents, model, DOMAIN_WEIGHTS)


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, with the labels of a fifth held out from learning."""
    features = stage(text_features(read_table(spark, tables_dir, "documents")), "features")
    held_out = _held_out(5, 0)
    model = fit_quality(features, read_table(spark, tables_dir, "labels"), ~held_out)
    return score_quality(features, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def curve_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document along a Hilbert curve over language, source and size."""
    placed = assign_shards(read_table(spark, tables_dir, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "curve")


def address_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block for the address of every page."""
    return judge_addresses(read_table(spark, tables_dir, "pages"), ADDRESS_RULES, UNWANTED_WORDS)


def text_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, with a quarter held out from learning."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = _held_out(4, 2)
    found = identify_languages(documents.select("doc_id", "text"), LanguageModel.learn(documents, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")


def infill_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document rearranged for filling in its middle, with checksums of the result and of the text rebuilt from it."""
    made = fill_in_middle(read_table(spark, tables_dir, "documents"))
    return made.select("doc_id", F.col("units").alias("n"), "form", F.col("first").alias("prefix_chars"),
                       (F.col("second") - F.col("first")).alias("middle_chars"),
                       F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
                       F.sha2(restore_text(F.col("output"), F.col("form")).cast("binary"), 256).alias("restored_sha256"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and checksum of what strict patterns find, and all spans."""
    documents = read_table(spark, tables_dir, "documents")
    found = find_personal_data(documents.select("doc_id", "text"), learn_spans(documents))
    strict = F.filter("personal", lambda s: s.by_pattern)
    kinds = F.transform(strict, lambda s: s.kind)
    counts = [(F.size(strict) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(span_list(strict).cast("binary"), 256).alias("base_sha256"),
                        span_list(F.col("personal")).alias("spans"))
