"""Fingerprints from words after common ones, against plain Python on made-up texts."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest

from tests.llm.test_corpus import edited, prose, table
from tidemark.llm.spots import ANCHORS, fingerprint_groups, fingerprints, signatures


def chains(text: str | None) -> set[tuple]:
    words = re.findall(r"[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", (text or "").lower())
    common = [w in ANCHORS for w in words]
    sparse = sum(common) * 25 < len(words)
    common = [c and not sparse for c in common]
    content = [i for i, c in enumerate(common) if not c]
    found = {(words[a], words[b]) for n, (a, b) in enumerate(zip(content, content[1:]))
             if n == 0 or sparse or common[a - 1]}
    return found or ({tuple(words)} if words else set())


def running_text(seed: int, words: int) -> list[str]:
    rng = random.Random(seed)
    return [rng.choice(ANCHORS) if rng.random() < 0.4 else w for w in prose(seed, words)]


def test_signatures_match_plain_chains(spark):
    texts = [" ".join(running_text(i, i)) for i in range(40)] + [None, "", "?!", "word", "the of", "The end, of: days", "a\nb"]
    texts += [" ".join(prose(5, 80)), texts[30] + " " + texts[31]]
    sets = [chains(t) for t in texts]
    got = signatures(pa.array(texts))
    assert [sum(int(s) >> 32 == i for s in got) for i in range(len(texts))] == [len(s) for s in sets]
    rows = [(i, t, u) for i, (t, u) in enumerate(zip(texts, texts[-2:] + texts))]
    found = fingerprints(spark.createDataFrame(rows, "key int, text string, other string"), others=["other"]).collect()
    for r in found:
        a, b = chains(rows[r.key][1]), chains(rows[r.key][2])
        assert r.other_likeness == pytest.approx(len(a & b) / len(a | b) if a | b else 1)
        assert len(r.text_fingerprint) == 8 * len(a)


def test_groups_match_all_pairs(spark):
    base, rng = running_text(1, 400), random.Random(2)
    texts = [" ".join(edited(base[:n], rng.sample(range(n), k))) for n in (400, 360, 330, 200) for k in (0, 0, 3, 9, 20, 40)]
    texts += [None, "", "one", "ONE.", *[" ".join(running_text(i, 50)) for i in range(10, 20)]]
    sets, group = [chains(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_signatures, r.component_id) for r in fingerprint_groups(table(spark, texts)).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_groups_of_odd_ids(spark):
    rows = spark.createDataFrame([(None, "of a b"), (1, "of a b"), (1, "of a b"), (2, "of a b")], "doc_id long, text string")
    assert sorted(map(tuple, fingerprint_groups(rows).collect()), key=repr) == [(1, 1, 1), (1, 1, 1), (2, 1, 1), (None, 1, None)]
    assert fingerprint_groups(rows.limit(0)).count() == 0
    assert fingerprints(rows.limit(0)).count() == 0
