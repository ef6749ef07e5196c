"""From raw documents to shards of training text.

Each stage takes what the one before kept, written as Parquet, and returns whole
documents; the last adds their shard. Other columns travel along, whatever their names;
only a column named `shard` gives way to the shard. A stage drops a document without a key only
where it must tell documents apart, which is when it looks for near copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.hilbert import sort_into_shards
from ledgerline.llm.jaccard import near_duplicates
from ledgerline.llm.languages import UNKNOWN, LanguageModel, identify_languages
from ledgerline.llm.mixing import DomainModel, mix_documents
from ledgerline.llm.phrase_index import find_benchmark
from ledgerline.llm.queries import DOMAIN_WEIGHTS, SHARDS, domain_label, read_table
from ledgerline.sources.staging import stage


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without a letter and those that no learned language explains."""
    model = LanguageModel.learn(docs, F.lit(True))
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), "text")
    found = identify_languages(whole, model)
    return found.where((F.col("lang_pred") != UNKNOWN) & F.col("fits")).select("document.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest key of each near-duplicate class."""
    kept = near_duplicates(docs).where("class_id = doc_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    leaks = find_benchmark(docs, read_table(spark, sf_dir, "benchmark")).where("n_hit > 0").select("doc_id")
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop text that is labelled or judged toxic and thin out poor text to its share; sound text stays."""
    labels = read_table(spark, sf_dir, "labels")
    model = DomainModel.fit(docs, labels, domain_label())
    mixed = mix_documents(docs, model, DOMAIN_WEIGHTS | {"toxic": 0.0}, most=1.0, fixed={"sound": 1.0, "toxic": 0.0})
    known = labels.where(domain_label() == "toxic").select("doc_id")
    used = mixed.where("copies > 0").select("doc_id").join(known, "doc_id", "left_anti")
    return docs.join(used, "doc_id", "left_semi").select(*docs.columns)


def sort_by_curve(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Order the documents along the Hilbert curve and add their shard."""
    return sort_into_shards(docs, SHARDS)


STAGES = [
    ("language identification", keep_known_languages),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing to target weights", mix_domains),
    ("sharding", sort_by_curve),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for _, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), "pipeline")
    return docs
