"""Clean a corpus for training: toxic texts, near copies, benchmark passages and secrets go, the rest is encoded.

Each stage takes the documents that the one before it kept. Its result is
written as Parquet in the session's shared folder and read again, so a lost
executor never sets the work back further than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardvault.llm.bpe import encode_and_decode
from cardvault.llm.columns import free_name
from cardvault.llm.decontamination import find_benchmark_passages
from cardvault.llm.near_duplicates import drop_near_duplicates
from cardvault.llm.secrets import find_secrets, redact
from cardvault.llm.toxicity import learn_from_training_fold, score_toxicity
from cardvault.session import scratch_dir


# A benchmark item with fewer words, such as a one-word answer, stands in many clean texts and gives nothing away.
LEAST_ITEM_WORDS = 5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that a classifier trained on the labelled ones does not find toxic. Null and empty texts stay."""
    model = learn_from_training_fold(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    found = free_name(docs, "toxicity")
    return score_toxicity(docs, model, into=found).filter(~F.col(found)["toxic"]).drop(found)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies. Null and empty texts are no copies of each other, and stay."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without a passage of the benchmark: ten words of an item, or a shorter item of five words or more."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    telling = F.regexp_count(F.lower("text"), F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")) >= LEAST_ITEM_WORDS
    found = free_name(docs, "passages")
    return find_benchmark_passages(docs, items.filter(telling), into=found).filter(F.col(found)["n_hit"] == 0).drop(found)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret in their texts. Null texts stay null."""
    secrets = free_name(docs, "secrets")
    found = find_secrets(docs, into=secrets)
    return found.withColumn("text", redact("text", secrets)).withColumn("n_chars", F.length("text").cast("long")).drop(secrets)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids, and the text that a model's reader gets back from them. Null texts have no ids."""
    return encode_and_decode(docs, keep=["doc_id", "lang", "source"]).select("doc_id", "lang", "source", "coded.*")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder."""
    folder = scratch_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
