"""The corpus operators with production parameters over the whole standard tables.

Every function takes (spark, folder of the tables) and returns a digest of its operator's result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm import (chats, contamination, divergence, exact, jaccard, language, lines, mixing, periods, private, sharding,
                           suffixes, warc)
from tallyloom.llm.texts import full_text, table
from tallyloom.session import fresh_path

#: Documents that no language model learns from.
HELD_OUT = "coalesce(crc32(cast(doc_id AS string)) % 4 = 2, false)"
#: Words that benchmark windows cover.
N_HIT = "aggregate(hits, 0L, (n, span) -> n + span[1] - span[0])"


def contaminated() -> Column:
    """A twentieth of the words, and one at least, stand in benchmark windows."""
    return F.expr(f"{N_HIT} > 0 AND 20 * {N_HIT} >= n_words")


def exact_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's group of equal texts; the documents with the lower half of the ids are the snapshot."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    middle = docs.agg(((F.min("doc_id") + F.max("doc_id")) / 2).alias("middle")).first()["middle"]
    return exact.deduplicate(docs, F.col("doc_id") <= F.lit(middle))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document the mix of all sources takes, and into which output shards."""
    documents, _ = mixing.mix(table(spark, sf_dir, "documents").select("doc_id", "text", "source"))
    return documents.select("doc_id", "size", "source_size", "target", "taken", "output_shards")


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the documents into eight shards of near equal bytes, then read every document's place back.

    The documents lie by source before. A shard that neither gains nor loses any isn't written anew.
    """
    size, crc = (F.octet_length(full_text()) + 1).cast("long").alias("size"), F.crc32(full_text()).alias("text_crc32")
    docs = table(spark, sf_dir, "documents").select("doc_id", "source", "text", size, crc)
    old = F.pmod(F.crc32("source"), F.lit(8))
    placed = sharding.reshard(docs, old, 8, F.col("size"), told_by=["doc_id", "source", "size", "text_crc32"]).drop("size", "text_crc32")
    path = fresh_path(spark, "shards")
    written = sharding.rewrite_affected(placed, old, path)
    rows = spark.read.schema(placed.schema).parquet(path)
    if len(written) < 8:
        rows = rows.unionByName(placed.where(~F.col("shard").isin(written)))
    return rows.select("doc_id", size, crc, F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's language under models trained on the documents that are not held out."""
    docs = table(spark, sf_dir, "documents")
    model = language.train(docs.where(f"doc_id IS NOT NULL AND NOT {HELD_OUT}").select("doc_id", "text", "lang"))
    return language.identify(docs.select("doc_id", "text", F.expr(HELD_OUT).alias("held_out")), model).drop("text")


def benchmark_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of every document that stand in benchmark windows, and which items they come from."""
    found = contamination.find_contamination(
        table(spark, sf_dir, "documents").select("doc_id", "text"), table(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", F.expr(N_HIT).alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), contaminated().alias("contaminated"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every page into web archives, then read lengths, digests and revisits back.

    Responses are read with their payloads, from which length and digest are worked out anew. Revisits
    are read by their headers alone.
    """
    path = fresh_path(spark, "warc")
    warc.archive_pages(table(spark, sf_dir, "pages"), path)
    read = spark.read.format("warc")
    responses = read.schema("record_id string, record_type string, payload binary").load(path).where("record_type = 'response'").select(
        warc.page_number("record_id").alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"), "record_type", F.lit(None).cast("long").alias("refers_to"))
    revisits = read.schema(warc.SCHEMA.replace(", payload binary", "")).load(path).where("record_type = 'revisit'").select(
        warc.page_number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        warc.page_number("refers_to").alias("refers_to"))
    return responses.unionByName(revisits)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's group of near duplicates: four-word shingles, a similarity of 0.85 or more."""
    return jaccard.near_duplicates(table(spark, sf_dir, "documents"), size=4, percent=85)


def line_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every line of every document with its class of near-equal lines, and whether it stays.

    Lines of any length link when one edit lies between them, or two from 100 characters on.
    """
    return lines.deduplicate_lines(table(spark, sf_dir, "documents").select("doc_id", "text"), edits=2, least_chars=0, step=100)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that also start elsewhere.

    A cut may go through a character; its remaining bytes count in the digest and are replaced in the text.
    """
    cut = suffixes.remove_repeats(table(spark, sf_dir, "documents"), 400)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
                      F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts and spans of the patterns, and all spans with the inferred ones."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    found = private.find_private(docs, private.train(docs)).select("doc_id", "patterned", "inferred")
    counts = [F.regexp_count("patterned", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in private.KINDS]
    every = F.filter(F.concat(F.split("patterned", ","), F.split("inferred", ",")), lambda s: s != "")
    kinds = F.array(*map(F.lit, private.KINDS))
    placed = F.transform(every, lambda s: F.struct(
        F.split(s, ":")[1].cast("int").alias("start"), F.array_position(kinds, F.split(s, ":")[0]).alias("kind"), s.alias("span")))
    return found.select("doc_id", *counts, F.sha2("patterned", 256).alias("base_sha256"),
                        F.array_join(F.array_sort(placed).getField("span"), ",").alias("spans"))


def repeating_words(docs: DataFrame) -> DataFrame:
    """Runs of repeating words in every document (doc_id, text): their number, the longest one, and digests."""
    found = periods.periodic_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"], r.alias("run")))).getField("run")
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), *[F.col(f"longest.{c}").alias(c) for c in ("start", "length", "period")],
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))


def formatted_chats(conversations: DataFrame) -> DataFrame:
    """Every conversation (conv_id, turn, role, text) formatted for training, then read back and digested."""
    messages, replies = chats.number_messages(conversations)
    done = chats.format_branches(replies, messages, branches=None)
    turns = F.transform(chats.read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    read = done.select("root", "n_turns", F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
                       chats.learned_text(F.col("formatted"), F.col("learned")).alias("loss"),
                       F.char_length("formatted").cast("long").alias("formatted_chars"))
    names = replies.where("parent IS NULL").select(F.col("node").alias("root"), "conv_id")
    return read.join(names, "root").select(
        "conv_id", "n_turns", "turns_sha256", F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars")


def source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far every two sources of a language differ in their words, and ten words that mark each source."""
    return divergence.audit_sources(table(spark, sf_dir, "documents"))
