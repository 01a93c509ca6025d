"""The corpus pipeline: from raw documents to balanced shards of a clean, mixed corpus.

Each stage takes (spark, docs, folder of the tables) and returns a DataFrame. ``run`` writes every
stage's result to the shared folder and reads it back as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm import contamination, jaccard, language, mixing, queries, sharding
from tallyloom.llm.texts import table
from tallyloom.session import fresh_path


def keep_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents without any language, and set ``lang`` to the predicted one."""
    found = language.identify(docs, language.train(docs.select("doc_id", "text", "lang")))
    kept = found.where(F.col("lang_pred") != language.UNKNOWN)
    return kept.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles are 80 % alike or more."""
    return jaccard.keep_one(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents of which a twentieth or more stands in the benchmark."""
    return contamination.find_contamination(docs, table(spark, sf_dir, "benchmark")).where(~queries.contaminated()).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out documents so that the sources reach their target weights."""
    documents, _ = mixing.mix(docs)
    return mixing.mixed_texts(docs, documents)


def balance_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document its shard and slot among eight shards of near equal bytes."""
    return sharding.reshard(docs, F.pmod(F.crc32("source"), F.lit(8)), 8)


STAGES = [
    ("language identification", keep_known_language),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_sources),
    ("sharding", balance_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the last one's result."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = fresh_path(spark, "corpus-stage")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
