"""How far sources differ in the words they use, within each language.

Every term of a language becomes a row of its sources' shares, in the order of the sources. Most rows begin
alike, so they are put into a frequent-pattern tree: a node stands for all rows with the same beginning. What two
sources add to their distance when both use a term is worked out once per node and ancestor, times the rows that
pass through. What a term adds when only one of the two has it depends on that one's share alone, and comes
from a histogram of the shares.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.texts import sliced, word_numbers
from tallyloom.operators.joins import bounded_broadcast
from tallyloom.session import reliable_checkpoint

NO_LETTERS = r"\x00-\x40\x5B-\x60\x7B-\x7F"
SLICE_BYTES = 8 << 20


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, n_docs): how often each group of documents has a term, and in how many of them."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text", SLICE_BYTES):
            words, numbers, starts = word_numbers(pc.ascii_lower(batch.column("text")), NO_LETTERS)
            if not len(words):
                continue
            terms = int(numbers.max()) + 1
            per_text, at, n = np.unique(np.repeat(np.arange(batch.num_rows), np.diff(starts)) * terms + numbers,
                                        return_index=True, return_counts=True)
            langs, sources = (batch.column(c).dictionary_encode() for c in ("lang", "source"))
            group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
            _, first, inverse, n_docs = np.unique(group[per_text // terms] * terms + per_text % terms,
                                                  return_index=True, return_inverse=True, return_counts=True)
            text = pa.array(per_text[first] // terms)
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang").take(text), batch.column("source").take(text), words.take(pa.array(at[first])).cast(pa.string()),
                 pa.array(np.bincount(inverse, n).astype(np.int64)), pa.array(n_docs)], ["lang", "source", "term", "n", "n_docs"])

    parts = docs.mapInArrow(count, "lang string, source string, term string, n long, n_docs long")
    return parts.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))


def share(n: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share in billionths, 1 at least, in whole numbers. ``terms`` is above 0."""
    return F.call_function("div", (n + 2).cast("decimal(20,0)") * 1_000_000_000, total + 2 * terms) + 1


def distance(p, q):
    """What a term adds to the distance of two groups, in whole numbers. Takes columns or arrays."""
    if isinstance(p, Column):
        return F.call_function("div", (p - q) * (p - q), p + q)
    return (p - q) * (p - q) // (p + q)


def tree_corrections(langs: np.ndarray, sources: np.ndarray, shares: np.ndarray, unused: np.ndarray, times: np.ndarray) -> dict:
    """{(lang, source, later source): correction} from rows in order, one column per depth, ``sources`` -1 past a row's end.

    ``shares`` are those of the terms, ``unused`` the share that a term without occurrences has in that source.
    """
    starts = np.concatenate([[True], langs[1:] != langs[:-1]])
    found: dict[tuple[int, int, int], int] = {}
    for depth in range(sources.shape[1]):
        # A node starts where its own item or any above it changes.
        starts = starts.copy()
        starts[1:] |= (sources[1:, depth] != sources[:-1, depth]) | (shares[1:, depth] != shares[:-1, depth])
        node = np.flatnonzero(starts)
        through = np.add.reduceat(times, node)
        real = sources[node, depth] >= 0
        node, through = node[real], through[real]
        q, q_unused = shares[node, depth], unused[node, depth]
        for above in range(depth):
            p, p_unused = shares[node, above], unused[node, above]
            both = distance(p, q) - distance(p, q_unused) - distance(p_unused, q) + distance(p_unused, q_unused)
            pairs, inverse = np.unique(np.stack([langs[node], sources[node, above], sources[node, depth]]), axis=1, return_inverse=True)
            sums = np.zeros(pairs.shape[1], np.int64)
            np.add.at(sums, inverse.ravel(), both * through)
            for pair, value in zip(pairs.T.tolist(), sums.tolist(), strict=True):
                found[tuple(pair)] = found.get(tuple(pair), 0) + value
    return found


def shared_terms(rows: DataFrame) -> DataFrame:
    """(lang, source, other, value): the corrections of every two sources, source before other.

    ``rows`` holds lang, path (source, p and unused, by source) and times. Each batch of rows becomes a tree.
    """
    def insert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            path, langs = batch.column("path"), batch.column("lang").dictionary_encode()
            lengths, items = pc.list_value_length(path).to_numpy(), path.flatten()
            names = items.field("source").dictionary_encode()
            place = np.arange(lengths.max()) < lengths[:, None]
            table = np.full((3, *place.shape), 1, np.int64)
            table[0] = -1
            for i, values in enumerate((names.indices, items.field("p"), items.field("unused"))):
                table[i][place] = values.to_numpy()
            found = tree_corrections(langs.indices.to_numpy(), *table, batch.column("times").to_numpy())
            if found:
                lang, one, other = np.array(list(found)).T
                yield pa.RecordBatch.from_arrays(
                    [langs.dictionary.take(pa.array(lang)), names.dictionary.take(pa.array(one)), names.dictionary.take(pa.array(other)),
                     pa.array(list(found.values()), pa.int64())], ["lang", "source", "other", "value"])

    ordered = rows.sortWithinPartitions("lang", "path")
    return ordered.mapInArrow(insert, "lang string, source string, other string, value long").groupBy("lang", "source", "other").agg(
        F.sum("value").alias("value"))


def audit_sources(docs: DataFrame, least_docs: int = 10, top: int = 10) -> DataFrame:
    """The distance of every two sources of a language, and the terms that mark each source.

    Takes text, lang and source. Terms are runs of letters and characters beyond ASCII, A-Z in lower case; each
    language keeps those that ``least_docs`` of its documents have. A group is a source within a language. Returns
    lang, source, part, item, value and rank (from 1; values fall, ties go by item):

    - part ``pair``: item is each other source of the language, value their distance over all kept terms;
    - part ``term``: item is one of the ``top`` terms that the group uses more than its language does.

    Nulls count as empty, so rows without a language or source form groups of their own. A group without terms
    has distances too, which are 0 where the language keeps no term. Repeated rows count each time, and an
    empty table gives an empty result. A term's row holds one item per source that uses it.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    counts = reliable_checkpoint(term_counts(docs))
    kept = counts.groupBy("lang", "term").agg(F.sum("n").alias("n_lang"), F.sum("n_docs").alias("n_docs")).where(F.col("n_docs") >= least_docs)
    used = reliable_checkpoint(counts.drop("n_docs").join(kept.drop("n_docs"), ["lang", "term"]))

    of_group = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    of_lang = used.groupBy("lang", "term").agg(F.first("n_lang").alias("n_lang")).groupBy("lang").agg(
        F.sum("n_lang").alias("lang_total"), F.count("*").alias("terms"))
    groups = docs.select("lang", "source").distinct().join(of_group, ["lang", "source"], "left").join(of_lang, "lang", "left")
    groups = groups.na.fill(0, ["total", "lang_total", "terms"]).withColumn(
        "unused", F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"), F.col("terms"))))
    groups = reliable_checkpoint(groups)
    totals = bounded_broadcast(groups)

    shares = used.join(totals, ["lang", "source"]).select(
        "lang", "source", "term", share(F.col("n"), F.col("total"), F.col("terms")).alias("p"), "unused",
        share(F.col("n_lang"), F.col("lang_total"), F.col("terms")).alias("q"))
    marks = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                         distance(F.col("p"), F.col("q")).alias("value"))

    rows = shares.groupBy("lang", "term").agg(F.array_sort(F.collect_list(F.struct("source", "p", "unused"))).alias("path"))
    both = shared_terms(rows.groupBy("lang", "path").agg(F.count("*").alias("times")))

    other = bounded_broadcast(groups.select("lang", F.col("source").alias("other"), F.col("unused").alias("other_unused")))
    one = shares.groupBy("lang", "source", "p", "unused").agg(F.count("*").alias("times")).join(other, "lang").where("source != other").select(
        "lang", "source", "other",
        ((distance(F.col("p"), F.col("other_unused")) - distance(F.col("unused"), F.col("other_unused"))) * F.col("times")).alias("value"))
    neither = groups.join(other, "lang").where("source != other").select(
        "lang", "source", "other",
        F.coalesce(F.col("terms") * distance(F.col("unused"), F.col("other_unused")), F.lit(0)).alias("value"))
    swapped = [F.col("lang"), F.col("other").alias("source"), F.col("source").alias("other"), F.col("value")]
    pairs = neither.union(one).union(one.select(swapped)).union(both).union(both.select(swapped)).groupBy("lang", "source", "other").agg(
        F.sum("value").alias("value")).select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), "value")

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return marks.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).union(
        pairs.withColumn("rank", F.row_number().over(order)))
