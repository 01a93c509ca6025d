"""The corpus operators against plain versions on small rows that the tests build."""

import collections
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyloom.llm import contamination, exact, jaccard, language, lines, links, mixing, private, queries, sharding, suffixes

DOCS = "doc_id long, text string"


def prose(seed, words, letters="abcdefgh"):
    r = random.Random(seed)
    return " ".join("".join(r.choices(letters, k=r.randint(1, 6))) for _ in range(words))


def odd_rows():
    """Copies, near copies, null and empty texts, repeated rows, a null id and a long text."""
    base = [prose(i, 60) for i in range(12)]
    rows = [(i, t) for i, t in enumerate(base)] + [(20 + i, t + " tail") for i, t in enumerate(base[:5])]
    return rows + [(40, base[0]), (41, None), (42, ""), (43, " \n"), (44, "Short"), (44, "Short"), (None, base[1]), (45, prose(99, 3000))]


@pytest.fixture
def docs(spark):
    return spark.createDataFrame(odd_rows(), DOCS)


def test_contamination_matches_a_plain_search(spark, docs):
    items = [(1, odd_rows()[3][1][30:160]), (2, "short"), (3, None), (4, "zz zz")]
    found = contamination.find_contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    windows = {}
    for item, text in items:
        words = contamination.words(text)
        for i in range(max(len(words) - 12, 0) if len(words) >= 13 else bool(words)):
            windows.setdefault(tuple(words[i:i + 13]), set()).add(str(item))
    for row in found:
        words, hit, names = contamination.words(row.text), set(), set()
        for window, ids in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    names |= ids
        assert (row.n_words, sum(b - a for a, b in row.hits), row["items"]) == (len(words), len(hit), sorted(names))
    assert any(r.hits for r in found)


def test_suffixes_sort_with_any_vocabulary():
    r = random.Random(5)
    for most in (1 << 20, 1 << 23, (1 << 31) - 1):
        text = [r.choice([1, 2, most // 2, most - 1, most]) for _ in range(400)]
        order = contamination.suffix_array(np.array(text))
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_exact_groups(docs):
    texts = collections.defaultdict(list)
    for i, t in odd_rows():
        texts[t or ""].append(i)
    rows = exact.deduplicate(docs, F.col("doc_id") < 20).collect()
    assert len(rows) == len(odd_rows()) and sum(r.kept for r in rows) == len(texts)
    sizes = collections.Counter((max(x for x in v if x is not None), len(v)) for v in texts.values() for _ in v)
    assert collections.Counter((r.keep_id, r.group_size) for r in rows) == sizes


def test_only_digests_that_pass_the_filter_join_the_snapshot(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "both"), (2, "both"), (3, "old"), (4, "old"), (5, "new"), (6, "new"), (7, "one")], DOCS)

    def sizes():
        return {r.doc_id: r.group_size for r in exact.deduplicate(docs, F.col("doc_id").isin(1, 3, 4)).collect()}

    assert sizes() == {1: 2, 2: 2, 3: 2, 4: 2, 5: 2, 6: 2, 7: 1}
    monkeypatch.setattr(exact, "screen", lambda snapshot, incoming, buckets: incoming.limit(0))
    assert sizes() == {1: 1, 2: 1, 3: 2, 4: 2, 5: 2, 6: 2, 7: 1}


def test_near_duplicates_match_all_pairs(docs):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()

    rows = [(i, shingles(t)) for i, t in odd_rows()]
    expected = collections.Counter()
    for i, s in rows:  # near copies here differ by one word, so one step reaches all
        linked = [j for j, u in rows if s and u and j is not None and 10 * len(s & u) >= 8 * len(s | u)]
        expected[(i, len(s), min(linked, default=i))] += 1
    assert collections.Counter(map(tuple, jaccard.near_duplicates(docs).collect())) == expected
    kept = jaccard.keep_one(docs).collect()
    assert len(kept) == len({r[2] for r in expected})


def test_texts_that_share_few_phrases_are_not_compared(spark, monkeypatch):
    compared, linked = [], links.linked_components

    def note(postings, *others):
        compared.append((postings.count(), *[x.count() for x in others[4:]]))
        return linked(postings, *others)

    monkeypatch.setattr(links, "linked_components", note)
    texts = [f"{prose(i, 80)} {prose(100 + i, 6)} {prose(101 + i, 6)}" for i in range(40)]
    rows = [*enumerate(texts), (99, texts[7] + " tail")]
    found = {r.doc_id: r.component_id for r in jaccard.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {i: 7 if i == 99 else i for i, _ in rows}
    assert compared == [(0, 1)]


def test_near_duplicates_of_any_size_and_number(spark):
    r = random.Random(3)
    texts = [" ".join(r.choices("abc", k=r.randint(1, 7))) for _ in range(60)]
    for copies, words in ((30, 50), (30, 20), (5, 90), (4, 12), (3, 40), (2, 9)):
        base = prose(copies * words, words).split()
        for _ in range(copies):
            near = [w if r.random() > 0.06 else f"{w}{r.randint(0, 9)}" for w in base]
            texts.append(" ".join(near[:r.randint(words * 3 // 4, words)]))
    sets = [{tuple(w[i:i + 2]) for i in range(max(len(w) - 1, 1))} for w in map(str.split, texts)]
    least = list(range(len(texts)))
    for _ in texts:
        before = least
        least = [min(before[j] for j, y in enumerate(sets) if 100 * len(x & y) >= 70 * len(x | y)) for x in sets]
        if least == before:
            break
    found = jaccard.near_duplicates(spark.createDataFrame([*enumerate(texts)], DOCS), size=2, percent=70).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), m) for i, (s, m) in enumerate(zip(sets, least, strict=True))}


def test_unrelated_texts_stay_whatever_their_ids(spark):
    a, b, c, d, e = (prose(i, 60) for i in range(5))
    rows = [(None, a), (None, b), (None, b + " tail"), (7, c), (7, d), (8, d + " tail"), (None, e), (None, e)]
    kept = jaccard.keep_one(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted(r.text.removesuffix(" tail") for r in kept) == sorted([a, b, c, d, e])
    assert sorted(r.doc_id for r in kept if r.doc_id) == [7, 7]


def test_lines_within_edits(spark):
    text = "a line of twenty characters\na line of twenty charakters\nline\nlime\na line of twenty characters"
    rows = lines.near_duplicate_lines(spark.createDataFrame([(1, text), (2, None)], DOCS)).collect()
    assert sorted((r.n_chars, r.n_lines) for r in rows) == [(4, 1), (4, 1), (27, 1), (27, 2)]
    assert len({r.class_id for r in rows}) == 3


def test_one_line_of_each_class_stays(spark):
    near = "a line of twenty charakters"
    rows = [(2, "a line of twenty characters\nb"), (1, f"top\n{near}\nb\nb"), (1, f"top\n{near}\nb\nb"), (3, None), (None, f"{near}\nlast"), (4, near)]
    docs = spark.createDataFrame(rows, DOCS)
    members = lines.deduplicate_lines(docs).collect()
    assert len(members) == sum(len(t.split("\n")) for _, t in rows if t)
    assert len({r.class_id for r in members}) == 4
    assert sorted((r.doc_id, r.position) for r in members if r.kept and r.doc_id) == [(1, 0), (1, 1), (1, 2)]
    cut = lines.remove_duplicate_lines(docs).collect()
    assert collections.Counter(map(tuple, cut)) == collections.Counter(
        [(1, f"top\n{near}\nb"), (1, ""), (2, ""), (3, None), (4, ""), (None, "last")])


def test_allowed_edits_grow_with_the_line(spark, tmp_path):
    long, short = prose(1, 80), prose(2, 12)[:40]
    texts = [long, "#" + long[:150] + long[151:], "##" + long[:90] + "#" + long[90:], short, short[:9] + "#" + short[10:], "#" + short[1:-1] + "#",
             "", "x", "line", "lime", "lip"]
    spark.createDataFrame([(i, t) for i, t in enumerate(texts)], DOCS).write.parquet(str(tmp_path / "documents.parquet"))
    found = collections.defaultdict(set)
    for r in queries.line_classes(spark, str(tmp_path)).collect():
        found[r.class_id].add(r.doc_id)
    assert sorted(map(sorted, found.values())) == [[0, 1], [2], [3, 4], [5], [6, 7], [8, 9], [10]]


def test_mix_reaches_targets_and_reruns_agree(spark):
    rows = [(i, prose(i, 150), "abc"[i % 3] if i % 7 else None) for i in range(200)] + [(900, None, "a"), (900, None, "a"), (901, "", "z")]
    docs = spark.createDataFrame(rows, DOCS + ", source string")
    first, second = (mixing.mix(docs)[0].drop("spans") for _ in range(2))
    assert sorted(map(str, first.collect())) == sorted(map(str, second.collect()))
    assert first.count() == len(rows) and first.where("taken > 3 * size").isEmpty()
    for r in first.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect():
        assert abs(r.taken - r.target) <= 0.05 * r.target


def test_shards_hold_the_blocks_that_documents_name(spark):
    # Every word names its document, so that a shard's words can be counted per document.
    sizes = {i: 20 + 37 * i % 300 for i in range(40)}
    rows = [(i, " \n".join(f"{i}.{j}" for j in range(n)), "ab"[i % 2]) for i, n in sizes.items()] + [(90, None, "a"), (91, " ", None)]
    docs = spark.createDataFrame(rows, DOCS + ", source string")
    documents, draws = mixing.mix(docs, output_shards=5)
    taken, shards = collections.Counter(), collections.defaultdict(set)
    blocks = mixing.packed_blocks(docs, documents, draws).collect()
    for block in blocks:
        words = block.text.split(" ")
        assert len(words) <= mixing.BLOCK_WORDS
        for word in words:
            doc = int(word.split(".")[0])
            taken[doc] += 1
            shards[doc].add(block.output_shard)
            assert "ab"[doc % 2] == block.source
    assert len(blocks) == draws.count() and {b.output_shard for b in blocks} == set(range(5))
    assert {r.doc_id: (r.taken, r.output_shards) for r in documents.collect()} == {
        i: (taken[i], sorted(shards[i])) for i, *_ in rows}


def test_block_indexes_are_permuted_at_any_size(spark):
    for blocks in (1, 7, 1000, mixing.STRIDES[0], 2 * mixing.STRIDES[1], (1 << 33) + 5, (1 << 42) - 1):
        some = sorted({*range(min(blocks, 1000)), *range(max(blocks - 1000, 0), blocks)})
        at = spark.createDataFrame([(i,) for i in some], "i long")
        for random in (3, -5, 1 << 62):
            got = [r[0] for r in at.select(mixing.permuted(F.col("i"), F.lit(blocks), F.lit(random))).collect()]
            strides = [p for p in mixing.STRIDES if blocks % p]
            assert sorted(got) == sorted((i * strides[random % len(strides)] + random % blocks) % blocks for i in some)
            assert len({*got}) == len(some)


def test_shards_are_even_and_slots_gapless(docs):
    placed = sharding.reshard(docs, F.pmod("doc_id", F.lit(2)), 3).collect()
    assert len(placed) == len(odd_rows())
    for shard in range(3):
        slots = sorted(r.slot for r in placed if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_few_rows_beside_the_wanted_keys_are_shuffled(spark):
    rows = spark.range(50_000).select("id", F.xxhash64("id").alias("key"))
    some = {r.id for r in links.perhaps_among(rows, rows.where("id < 1000").select("key"), "key").collect()}
    assert {*range(1000)} <= some and len(some) < 1100


def test_lines_with_other_letters_are_not_compared(spark, monkeypatch):
    met, linked = [], links.linked_components

    def count_pairs(postings, profiles, may_link, verify):
        x, y = (profiles.select(F.struct(*profiles.columns).alias(n)) for n in "xy")
        met.append(x.join(y, F.col("x.node") < F.col("y.node")).where(may_link("x", "y")).count())
        return linked(postings, profiles, may_link, verify)

    monkeypatch.setattr(links, "linked_components", count_pairs)
    same = prose(3, 12)
    docs = spark.createDataFrame([(i, f"{same} {word}") for i, word in enumerate(["pumpum", "gybbyg", "gybbyk"])], DOCS)
    classes = {r.first_doc_id: r.class_id for r in lines.near_duplicate_lines(docs).collect()}
    assert met == [1] and classes[0] != classes[1] == classes[2]


def test_lines_meet_by_few_substrings(spark, monkeypatch):
    looked_up, shared = [], links.shared_keys
    monkeypatch.setattr(links, "shared_keys", lambda postings: looked_up.append(postings.count()) or shared(postings))
    rows = []
    for i in range(60):
        line, (a, b) = prose(i, 40)[:130 + i], sorted(((37 * i) % 130, (61 * i) % 130))
        # Two edits that make the line longer, move its middle, or make it shorter.
        near = [line[:a] + "#" + line[a:b] + "#" + line[b:], line[:a] + "#" + line[a:b] + line[b + 1:], line[:a] + line[a + 1:b + 1] + line[b + 2:]][i % 3]
        rows += [(i, line), (i, near)]
    found = collections.defaultdict(set)
    for r in lines.deduplicate_lines(spark.createDataFrame(rows, DOCS), edits=2).collect():
        found[r.doc_id].add(r.class_id)
    assert all(len(x) == 1 for x in found.values()) and len(set.union(*found.values())) == 60
    assert looked_up[0] <= 6 * len(rows)


def test_only_shards_that_change_are_written(spark, tmp_path):
    # Shard 0 stays as it is; 1 gives half of its rows to 2.
    rows = [(i, "x" * 99, 0 if i < 100 else None if i < 200 else 1) for i in range(600)]
    docs = spark.createDataFrame(rows, DOCS + ", old int")
    placed = sharding.reshard(docs, F.col("old"), 3)
    shards = sharding.rewrite_affected(placed, F.col("old"), str(tmp_path / "shards"))
    assert 0 not in shards and {1, 2} == {*shards}
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert {r[0] for r in written.select("shard").distinct().collect()} == {1, 2}


def test_documents_are_written_into_their_shards(spark, tmp_path):
    rows = [(i, t, "abc"[i % 3] if i else None) for i, t in enumerate(t for _, t in odd_rows())]
    spark.createDataFrame(rows, DOCS + ", source string").write.parquet(str(tmp_path / "documents.parquet"))
    written, before = [], sharding.rewrite_affected
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(sharding, "rewrite_affected", lambda placed, old, path: written.append(path) or before(placed, old, path))
        places = queries.balanced_shards(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in places) == [r[0] for r in rows]
    texts = {r.doc_id: (r.text, r.shard, r.slot) for r in spark.read.parquet(written[0]).collect()}
    stay = {r.shard for r in places} - {shard for _, shard, _ in texts.values()}
    assert texts == {r.doc_id: (rows[r.doc_id][1], r.shard, r.slot) for r in places if r.shard not in stay} and texts


def test_repeated_passages_match_a_plain_count(docs):
    length, texts = 200, [(i, (t or "").encode()) for i, t in odd_rows()]
    starts = collections.Counter(t[i:i + length] for _, t in texts for i in range(len(t) - length + 1))
    expected = collections.Counter()
    for i, t in texts:
        cut = {b for p in range(len(t) - length + 1) if starts[t[p:p + length]] > 1 for b in range(p, p + length)}
        expected[(i, bytes(c for p, c in enumerate(t) if p not in cut), len(t), len(cut))] += 1
    got = suffixes.remove_repeats(docs, length).collect()
    assert collections.Counter((r.doc_id, bytes(r.kept), r.n_bytes, r.n_removed) for r in got) == expected


def test_personal_data(spark):
    # Made-up addresses and numbers.
    text = "+1 (499) 555-6503, a.b@x.example.com 10.0.0.256 10.0.0.25, 4111 1111 1111 1111; 4111111111111112"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], DOCS)
    rows = {r.doc_id: r for r in private.find_private(docs, private.train(docs)).collect()}
    assert [s.split(":")[0] for s in rows[1].patterned.split(",")] == ["phone", "email", "ip", "card"]
    assert rows[2].patterned == rows[3].patterned == rows[2].inferred == ""


def test_evidence_reaches_every_mention():
    n, k = 30, len(private.LABELS)
    label = np.array([0] * (n - 1) + [1])
    edges = np.array([(i, i + 1, 1) for i in range(n - 1)])
    zeros = np.zeros(n, np.int64)
    field = private.Field(np.full((private.SHAPES, k), 1 / k), np.stack([np.eye(k) + 0.001] * 2))
    assert (field.infer(private.Graph(zeros, zeros, zeros, zeros, label, edges)).argmax(1) == 1).all()


def test_languages_held_out(spark):
    rows = [(i, prose(i, 30, "abcde" if i % 2 else "cdefg"), "xy"[i % 2]) for i in range(200)]
    docs = spark.createDataFrame(rows, DOCS + ", lang string")
    found = language.identify(docs.where("doc_id >= 100"), language.train(docs.where("doc_id < 100"))).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 98
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !"), (4, "é")], DOCS)
    assert [r.lang_pred == "und" for r in language.identify(odd, language.train(docs)).orderBy("doc_id").collect()] == [True, True, True, False]
    assert language.identify(odd, language.train(docs.limit(0))).where("lang_pred != 'und'").isEmpty()


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS + ", source string")
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (contamination.find_contamination(none, items), exact.deduplicate(none, F.lit(True)), jaccard.near_duplicates(none),
                   lines.near_duplicate_lines(none), mixing.mix(none)[0], sharding.reshard(none, F.lit(0), 3),
                   suffixes.remove_repeats(none), private.find_private(none, private.train(none))):
        assert result.isEmpty()
