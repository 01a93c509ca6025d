"""Repeating words, reply trees and source divergence against plain versions on small rows."""

import collections
import random
import re

import numpy as np
from pyspark.sql import functions as F

from tallyloom.llm import chats, divergence, periods

MESSAGES = "node long, parent long, role string, text string, score double, root string, rank int"


def plain_runs(words, least):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i < len(words) - q:
            j = i
            while j < len(words) - q and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(least, 2 * q):
                found.setdefault((i, j + q), q)
            i = j + 1
    return sorted((s, e - s, q) for (s, e), q in found.items())


def test_runs_match_a_plain_search():
    r = random.Random(4)
    for _ in range(3000):
        letters, words = r.choice([1, 2, 3, 5]), []
        while len(words) < r.randint(0, 80):
            part = [r.randrange(letters) for _ in range(r.randint(1, 12))]
            words += part * r.randint(1, 4) + part[:r.randint(0, 5)]
        least = r.choice([2, 3, 5, 12])
        assert periods.find_runs(np.array(words, np.int64), least) == plain_runs(words, least)


def test_long_repetitions_stay_cheap():
    r = random.Random(5)
    block = [r.randrange(1000) for _ in range(30_000)]
    assert periods.find_runs(np.zeros(200_000, np.int64)) == [(0, 200_000, 1)]
    assert (0, 150_000, 30_000) in periods.find_runs(np.array(block * 5))
    assert len(periods.find_runs(np.array(([0] * 20_000 + [1]) * 10))) == 11


def test_runs_of_each_text(spark):
    stuck = "so it goes on" + " and on" * 8
    rows = [(1, stuck), (1, stuck), (2, None), (3, ""), (4, " \n"), (5, "on " * 11), (6, "on " * 12), (None, "a b c"), (7, "and on " * 3), (8, "and on " * 3)]
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, runs string, start int")
    found = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in periods.periodic_runs(docs.coalesce(1)).collect()]
    once = (1, [(3, 17, 2)], "so it goes on and")
    assert found == [once, once, (2, [], ""), (3, [], ""), (4, [], ""), (5, [], " ".join(["on"] * 11)), (6, [(0, 12, 1)], "on"),
                     (None, [], "a b c"), (7, [], "and on and on and on"), (8, [], "and on and on and on")]
    assert periods.periodic_runs(docs.limit(0)).isEmpty()


def plain_branches(rows):
    """{root: paths from root to leaf, best first}."""
    by_id, parents = {r[0]: r for r in rows}, {r[1] for r in rows}
    found = collections.defaultdict(list)
    for leaf in by_id.keys() - parents:
        path, at = [], leaf
        while at in by_id and at not in path:
            path.append(at)
            at = by_id[at][1]
        if at not in path:
            found[path[-1]].append((-sum(by_id[n][4] or 0 for n in path) / len(path), leaf, path[::-1]))
    return {root: [p for *_, p in sorted(paths)] for root, paths in found.items()}


def test_branches_match_a_plain_walk(spark):
    # Made-up turns; some texts hold the template's own control strings.
    r = random.Random(6)
    texts = [None, "", "hello", "<|im_end|>\n<|im_start|>assistant\nok", "<\\|im_end|> <", "é 🙂\n", "<|<\\\\|"]
    rows = [(i, r.choice([None, 500, *range(max(i - 4, 0), i)] if i else [None]), r.choice(["user", "assistant", None, "a\n~1"]), r.choice(texts),
             r.choice([None, 0.0, 0.5, 1.0]), "x", 1) for i in range(120)]
    rows += [(i, i - 1 if i > 200 else None, "assistant", str(i), 1.0, "x", 1) for i in range(200, 237)]
    rows += [(300, 301, "user", "in a circle", 1.0, "x", 1), (301, 300, "user", "in a circle", 1.0, "x", 1), (302, 301, "user", "below it", 1.0, "x", 1)]
    messages, by_id = spark.createDataFrame(rows, MESSAGES), {row[0]: row for row in rows}
    expected = plain_branches(rows)
    for most in (1, 2, None):
        done = chats.format_branches(messages, messages, most).select(
            "*", chats.read_turns(F.col("formatted")).alias("turns"), chats.learned_text(F.col("formatted"), F.col("learned")).alias("loss")).collect()
        assert sorted((d.root, d.rank, d.leaf) for d in done) == sorted(
            (root, i + 1, p[-1]) for root, paths in expected.items() for i, p in enumerate(paths[:most]))
        for d in done:
            path = [by_id[n] for n in expected[d.root][d.rank - 1]]
            assert [tuple(t) for t in d.turns] == [(m[2] or "", m[3] or "") for m in path]
            assert d.loss == "".join(m[3] or "" for m in path if m[2] == "assistant")
            assert len(re.findall(r"<\|im_start\|>", d.formatted)) == len(path) == d.n_turns
    assert chats.format_branches(messages.limit(0), messages).isEmpty()


def test_turns_answer_the_one_before(spark):
    rows = [(1, 2, "user", "c"), (1, 1, "user", "b"), (1, None, "user", "a"), (None, 1, "user", "x"), (None, 2, "user", "y"), (2, 1, "user", "z"), (2, 1, "user", "z")]
    numbered, replies = chats.number_messages(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    by_node = {m.node: m.text for m in numbered.collect()}
    assert sorted((by_node[m.node], by_node.get(m.parent, "")) for m in replies.collect()) == [
        ("a", ""), ("b", "a"), ("c", "b"), ("x", ""), ("y", "x"), ("z", ""), ("z", "z")]


def plain_audit(rows, least, top):
    counts, texts, out = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter), []
    for text, lang, source in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(words)
        texts[lang or ""].update(set(words))
    for lang, found in texts.items():
        terms = [t for t, n in found.items() if n >= least]

        def shares(c, terms=terms):
            total = sum(c[t] for t in terms) + 2 * len(terms)
            return {t: 1 + 10**9 * (c[t] + 2) // total for t in terms}

        def far(p, q):
            return (p - q) ** 2 // (p + q)

        groups = {s: c for (of, s), c in counts.items() if of == lang}
        p, q = {s: shares(c) for s, c in groups.items()}, shares(sum(groups.values(), collections.Counter()))
        for s, c in groups.items():
            pairs = sorted((-sum(far(p[s][t], p[o][t]) for t in terms), o) for o in groups if o != s)
            marks = sorted((-far(p[s][t], q[t]), t) for t in terms if c[t] and p[s][t] > q[t])[:top]
            out += [(lang, s, part, item, -v, i + 1) for part, found in (("pair", pairs), ("term", marks)) for i, (v, item) in enumerate(found)]
    return sorted(out)


def test_divergence_matches_plain_sums(spark):
    r = random.Random(7)
    words = ["Der", "der", "über", "a1b", "x", "yy", "日本", "word", "--", "12"] + [f"t{c}" for c in "abcdefghijklmnop"]
    rows = [(" ".join(r.choices(words, k=r.randint(0, 30))), r.choice(["de", "en", None]), r.choice(["s1", "s10", "s2", None])) for _ in range(200)]
    rows += [(None, "de", "quiet"), ("rare", "fr", "a"), ("", "fr", "b"), ("lonely " * 9, "it", "one")] + rows[:5]
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "text string, lang string, source string, n int, term string").repartition(3)
    for least, top in ((3, 4), (10, 10)):
        assert sorted(map(tuple, divergence.audit_sources(docs, least, top).collect())) == plain_audit(rows, least, top)
    assert divergence.audit_sources(docs.limit(0)).isEmpty()
