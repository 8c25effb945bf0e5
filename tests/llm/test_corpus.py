"""Corpus operators against direct computations on small made-up rows, with odd ones among them."""

from __future__ import annotations

import gzip
import hashlib
import random
import re
from collections import Counter
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import main_text, toxicity, warc
from tidemark.llm.credentials import find_secrets, mask_secrets
from tidemark.llm.decontamination import find_benchmark_items
from tidemark.llm.mixing import mix_sources
from tidemark.llm.near_duplicates import near_duplicate_groups
from tidemark.llm.nearest import nearest_vectors
from tidemark.llm.urls import match_lists

DOCS = "doc_id long, text string, lang string, source string, n_chars long, key int"  # key is no column of ours


def prose(seed: int, words: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(3, 9))) for _ in range(words)]


def table(spark, texts, first=0):
    rows = [(i, t, "en", f"s{i % 3}" if i % 5 else None, len(t or ""), 1) for i, t in enumerate(texts, first)]
    return spark.createDataFrame(rows, DOCS)


def edited(words, places):
    return [f"edit{i}" if i in places else w for i, w in enumerate(words)]


def test_near_duplicates_match_all_pairs(spark):
    base = prose(1, 120)
    rng = random.Random(2)
    texts = [" ".join(edited(base, rng.sample(range(120), k))) for k in (0, 0, 2, 5, 7, 9, 12, 20) for _ in range(6)]
    texts += [None, "", "one", "ONE", " \t\n", "one two", *[" ".join(prose(i, 60)) for i in range(10, 20)]]
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append(set(zip(w, w[1:])) if len(w) > 1 else {tuple(w)} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(table(spark, texts), 2).collect()}
    assert got == {i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}


def test_near_duplicates_of_odd_ids(spark):
    rows = spark.createDataFrame([(None, "a b c"), (1, "a b c"), (1, "a b c"), (2, "a b c")], "doc_id long, text string")
    got = Counter(tuple(r) for r in near_duplicate_groups(rows, 2).collect())
    assert got == Counter({(None, 2, None, True): 1, (1, 2, 1, True): 2, (2, 2, 1, False): 1})
    assert near_duplicate_groups(rows.limit(0)).count() == 0


def test_benchmark_items_exact_and_edited(spark):
    item, other = prose(5, 40), prose(6, 30)
    texts = [" ".join(prose(i, 50)) for i in range(50, 54)]
    texts += [texts[0] + ", " + " ".join(item).upper() + "! " + texts[1], " ".join(prose(80, 9) + edited(item, {4, 11, 18, 25, 32})),
              " ".join(edited(item, set(range(0, 40, 3)))), None, ""]
    bench = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(other)), (9, None), (None, "x"), (10, "two words")],
                                  "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in find_benchmark_items(table(spark, texts), bench).collect()}
    assert set(got) == {(4, 7), (5, 7)}
    assert got[4, 7].similarity == 1 and (got[4, 7].first_word, got[4, 7].last_word) == (50, 90)
    assert got[5, 7].similarity == pytest.approx(35 / 40)
    assert find_benchmark_items(table(spark, texts), bench.limit(0)).count() == 0


def test_benchmark_items_of_any_length(spark):
    rng, items, texts, want = random.Random(9), [], [], set()
    for words in range(1, 13):
        item = [f"w{words}x{i}" for i in range(words)]
        items.append((words, " ".join(item)))
        for edits in range(4):
            for _ in range(6):
                copy = list(item)
                for at in rng.sample(range(words), min(edits, words)):
                    copy[at] = rng.choice(["", f"other{len(texts)}"])
                if 5 * min(edits, words) <= words:
                    want.add((len(texts), words))
                texts.append(" ".join([*prose(len(texts), 5), *copy, *prose(len(texts) + 999, 5)]))
    texts.append(" ".join([*prose(1, 30_000), *[f"long{i}" for i in range(3000)], *prose(2, 30_000)]))
    items.append((13, " ".join(f"long{i}" for i in range(3000))))
    found = find_benchmark_items(table(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want | {(len(texts) - 1, 13)}


def test_secrets_and_their_counterparts(spark):
    # all credentials here are made up for the test
    access, key = "AKIA" + "B2C3" * 4, "aB3d" * 10
    texts = [f"é password = 'hunter22' {'0a' * 12}", f"{access} then {key} at https://vault.example.com/x", key,
             "see https://example.com/page", f"{access} {'x' * 1000} {key}", "token: abc", None, "", "login=bob secret=abcdefg"]
    rows = {r.doc_id: r for r in find_secrets(table(spark, texts)).collect()}
    kinds = {i: [s.kind for s in r.secret_spans] for i, r in rows.items()}
    assert kinds == {0: ["assign", "hex"], 1: ["access", "key", "endpoint"], 2: [], 3: [], 4: ["access"], 5: [], 6: [], 7: [],
                     8: ["login", "assign"]}
    assert [(s.start, s.end) for s in rows[0].strong_spans] == [(2, 22), (24, 48)]
    masked = {r.doc_id: (r.text, r.n_chars) for r in mask_secrets(spark, table(spark, texts), "").collect()}
    assert masked[0][0] == "é [secret]' [secret]" and masked[0][1] == len(masked[0][0])
    assert masked[3][0] == texts[3] and masked[6][0] is None


def test_secrets_match_plain_patterns(spark):
    # random strings shaped like credentials, made up for the test
    rng = random.Random(8)
    bits = ["password = 'abcdef1'", "TOKEN:xy", "api_key=Zz9/+=.", "AKIA" + "Q7" * 9, "AKIAQ7", "0f" * 13, "0f" * 5, "é𝒳", "\n", "secret: secret=abc123",
            "https://a.example/x", "login=bob", "word"]
    texts = [" ".join(rng.choices(bits, k=k)) for k in (1, 2, 5, 63, 64, 65, 300, 5000)] + ["".join(rng.choices(bits, k=200)), None, ""]
    docs = table(spark, texts).withColumns({c: F.lit(c) for c in ("more", "row_hash", "merged", "secret_spans")})
    patterns = [("assign", r"(?i:(?:password|passwd|secret|token|api_?key))[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)", 1, 6),
                ("access", r"AKIA[A-Z0-9]+", 0, 20), ("hex", r"[0-9a-f]+", 0, 24)]
    want = {i: sorted((m.start(), rank, m.end(), kind) for rank, (kind, p, group, least) in enumerate(patterns)
                      for m in re.finditer(p, text or "") if len(m[group]) >= least) for i, text in enumerate(texts)}
    found = {r.doc_id: r for r in find_secrets(docs).collect()}
    assert {i: [tuple(s) for s in r.strong_spans] for i, r in found.items()} == want
    masked = {r.doc_id: r for r in mask_secrets(spark, docs, "", "#").collect()}
    for i, text in enumerate(texts):
        out, at = [], 0
        for s in found[i].secret_spans:
            if s.start >= at:
                out += [text[at:s.start], "#"]
            at = max(at, s.end)
        assert masked[i].text == (text and "".join(out) + text[at:])
        assert (masked[i].more, masked[i].row_hash, masked[i].secret_spans) == ("more", "row_hash", "secret_spans")
    assert find_secrets(docs.limit(0)).count() == 0 == mask_secrets(spark, docs.limit(0), "").count()


def test_many_secrets_in_one_text(spark):
    text = "token=abcdef1 " * 100_000  # made up for the test
    masked = mask_secrets(spark, table(spark, [text]), "", "#").first()
    assert masked.text == "# " * 100_000 and masked.n_chars == 200_000


def test_mix_meets_targets(spark):
    texts = [" ".join(prose(i, i % 37)) for i in range(300)] + [None, ""]
    docs = table(spark, texts).unionByName(table(spark, texts[:3]))
    rows = mix_sources(docs).collect()
    assert len(rows) == 305 and sorted(map(tuple, mix_sources(docs).collect())) == sorted(map(tuple, rows))
    assert all(0 <= r.taken <= 2 * r.size for r in rows)
    taken, target = Counter(), {}
    for r in rows:
        taken[r.source_size] += r.taken
        target[r.source_size] = r.target
    assert sum(target.values()) == pytest.approx(1.5 * sum(r.size for r in rows))
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert mix_sources(docs.limit(0)).count() == 0


def test_toxicity_learns_words(spark):
    rng = random.Random(4)
    rows = []
    for i in range(400):
        words, toxic = prose(i, 40), i % 4 == 0
        if toxic:
            words[rng.randrange(40)] = rng.choice(["gronk", "blarf,", "gronkest"])
        rows.append((i, " ".join(words), "en", int(toxic)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model, limits = toxicity.train(frame.where("doc_id < 300"))
    scored = toxicity.score_toxicity(frame.where("doc_id >= 300"), model).collect()
    assert np.mean([(r.toxicity >= limits[None]) == r.toxic for r in scored]) > 0.95
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "gronk " * 50_000)], "doc_id long, text string")
    assert all(0 <= r.toxicity <= 1 for r in toxicity.score_toxicity(odd, model).collect())
    assert toxicity.train(frame.where("toxic = 0"))[0] is None
    model, limits = toxicity.train(frame.where("doc_id < 300"), shard=100)  # averaged over several shards
    scored = toxicity.score_toxicity(frame.where("doc_id >= 300"), model).collect()
    assert np.mean([(r.toxicity >= limits[None]) == r.toxic for r in scored]) > 0.95


def test_toxicity_learns_from_every_label(spark):
    docs = spark.range(16_000).selectExpr("id AS doc_id", "'some words' AS text", "'en' AS lang")
    labels = spark.range(16_000).selectExpr("id AS doc_id", "cast(id % 2 AS int) AS toxic")
    used = toxicity._labelled(docs, labels)
    assert used.count() == docs.where(~toxicity.held_out()).count() > 10_000


def test_toxic_filter_learns_from_every_label(spark, tmp_path, monkeypatch):
    docs = spark.range(16_000).selectExpr("id AS doc_id", "'some words' AS text", "'en' AS lang")
    spark.range(16_000).selectExpr("id AS doc_id", "cast(id % 2 AS int) AS toxic").write.parquet(f"{tmp_path}/labels.parquet")
    used = []
    monkeypatch.setattr(toxicity, "train", lambda rows: used.append(rows.count()) or (None, {None: 0.5}))
    assert toxicity.drop_toxic(spark, docs, str(tmp_path)).count() == 16_000
    assert used == [16_000]


def test_toxicity_thresholds_come_from_every_label(spark, monkeypatch):
    texts = [("made up for the test: a vile word" if i % 4 == 0 else "made up for the test: a kind word") + f" {i}" for i in range(200)]
    frame = spark.createDataFrame([(i, t, "en", int(i % 4 == 0)) for i, t in enumerate(texts)], "doc_id long, text string, lang string, toxic int")
    counted = []
    chosen = toxicity._best_threshold
    monkeypatch.setattr(toxicity, "_best_threshold", lambda cells: counted.append(sum(c.number for c in cells)) or chosen(cells))
    toxicity.train(frame)
    assert counted == [200, 200]  # for all languages and for English


@pytest.mark.parametrize("offset", [0, 3000])
def test_nearest_vectors_recall(spark, offset):
    rng = np.random.default_rng(1)
    points = (offset + rng.normal(size=(1500, 16))).astype(np.float32)
    points[100:140] = points[0]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    rows += [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {}
    for r in nearest_vectors(frame, frame.where("vec_id % 50 = 0")).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    hits = 0
    exact = points.astype(np.float64)
    for q in range(0, 1500, 50):
        far = np.sqrt(((exact - exact[q])**2).sum(1))
        best = [i for i in np.lexsort([np.arange(1500), far]) if i != q][:10]
        hits += len(set(best) & {v for _, v, _ in got[q]})
        assert all(s == pytest.approx(far[v]) for _, v, s in got[q])
    assert len(got) == 30 and hits >= 0.9 * 300
    assert [v for _, v, _ in sorted(got[0])] == list(range(100, 110))
    assert nearest_vectors(frame.limit(0), frame).count() == nearest_vectors(frame, frame.limit(0)).count() == 0


def test_lists_apply_as_of_the_fetch(spark):
    def day(d):
        return datetime(2024, 1, d)

    entries = spark.createDataFrame([("Bad.example", "add", day(5)), ("bad.example", "remove", day(10)),
                                     ("bad.example", "add", day(20)), ("ok.example/ads", "add", day(1)), (None, "add", day(1))],
                                    "rule string, action string, dated timestamp")
    cases = [("http://www.bad.example/x", 4, []), ("http://www.bad.example/x", 5, ["bad.example"]),
             ("https://u@bad.example:80", 9, ["bad.example"]), ("http://bad.example", 10, []), ("http://BAD.example/", 25, ["bad.example"]),
             ("http://notbad.example", 6, []), ("http://ok.example/ads/1?q", 6, ["ok.example/ads"]), ("http://ok.example/", 6, []),
             (None, 6, []), ("nonsense", 6, [])]
    captures = spark.createDataFrame([(i, u, day(d)) for i, (u, d, _) in enumerate(cases)], "id int, url string, fetched_at timestamp")
    got = {r.id: r.rules for r in match_lists(captures, entries, cell_days=3).collect()}
    assert got == {i: rules for i, (_, _, rules) in enumerate(cases)}


def test_rules_keep_the_case_of_paths(spark):
    day = datetime(2024, 1, 1)
    entries = spark.createDataFrame([("Site.Example/Private/", "add", day)], "rule string, action string, dated timestamp")
    captures = spark.createDataFrame([(f"http://SITE.example/{p}/x", day) for p in ("Private", "private")],
                                     "url string, fetched_at timestamp")
    assert {r.url: r.rules for r in match_lists(captures, entries).collect()} == {
        "http://SITE.example/Private/x": ["site.example/Private"], "http://SITE.example/private/x": []}


def test_rules_for_top_level_domains_cover_every_host(spark):
    day = [datetime(2024, 1, d) for d in range(1, 11)]
    entries = spark.createDataFrame([("example", "add", day[2]), ("example", "remove", day[7]), ("h3.example", "add", day[0])],
                                    "rule string, action string, dated timestamp")
    rows = [(f"http://h{i % 40}.{'example' if i % 3 else 'test'}/{i % 7}", day[i % 10], i % 2) for i in range(400)]
    captures = spark.createDataFrame(rows, "url string, fetched_at timestamp, share int")  # share is no column of ours

    def rules(url, at):
        host = url.split("/")[2]
        return [r for r, on in (("example", day[2] <= at < day[7]), ("h3.example", True)) if on and f".{host}".endswith(f".{r}")]

    got = Counter((r.url, r.fetched_at, r.share, tuple(r.rules), r.listed) for r in match_lists(captures, entries).collect())
    assert got == Counter((u, at, n, tuple(rules(u, at)), bool(rules(u, at))) for u, at, n in rows)
    assert match_lists(captures.limit(0), entries).count() == 0
    assert match_lists(captures, entries.limit(0)).where("listed").count() == 0


def test_article_without_page_furniture(spark):
    def page(i):
        text = [" ".join(prose(9 * i + j, 12)) for j in range(4)]
        return (f"<html><head><title>t</title></head><body><nav><ul><li><a>{text[0][:9]}</a><li>home</ul></nav><div class='cookie-notice'>"
                f"we use cookies</div><article><h1>Title {i}</h1><p>{text[1]} &amp;\n more<p><b>{text[2]}</article>"
                f"<section id=comments><p>{text[3]}</section><script>var a='<p>';</script><footer>&copy; x</footer></body>",
                f"Title {i}\n{text[1]} & more\n{text[2]}")

    made = [page(i) for i in range(60)]
    frame = spark.createDataFrame([(i, h, "kept") for i, (h, _) in enumerate(made)] + [(90, None, ""), (91, "", "")],
                                  "page_id long, html string, note string")
    got = {r.page_id: r.text for r in main_text.extract_main_text(frame).collect()}
    assert got == {**{i: t for i, (_, t) in enumerate(made)}, 90: "", 91: ""}


def test_pages_of_plain_containers(spark):
    def page(i):
        lines = [" ".join(prose(50 * i + j, 15 + 3 * j)) for j in range(5)]
        short = "".join(f"<div>{' '.join(prose(i + j, 2))}</div>" for j in range(6))
        return f"<body>{short}<div>{''.join(f'<div>{line}</div>' for line in lines)}</div>{short}</body>", "\n".join(lines)

    made = [page(i) for i in range(40)]
    got = main_text.extract_main_text(spark.createDataFrame([(i, h) for i, (h, _) in enumerate(made)], "page_id long, html string"))
    assert sum(r.text == made[r.page_id][1] for r in got.collect()) >= 36
    empty = main_text.extract_main_text(spark.createDataFrame([], "page_id long, html string"))
    assert empty.count() == 0


def test_broken_markup():
    for page in ("<a " * 100_000, "<a x=\"'" * 50_000, "<!--" * 100_000):
        assert main_text.blocks_of("<p>first" + page) == [(["p"], "first")]
    assert len(main_text.blocks_of("<div>x</p>" * 30_000)) == 30_000
    assert [t for _, t in main_text.blocks_of("a < b<p title='>'>c<3 &lt; <b x>d</b>")] == ["a < b", "c<3 < d"]


def test_archives_round_trip(spark, tmp_path):
    html = ["<p>a</p>", None, "", "x\r\n\r\n", "\r\n\r\n\r\n", "é" * 600, "é" * 600, "é" * 600, "ends\r\n", "s" * 17_000_000]
    pages = spark.createDataFrame([(i, f"http://h/{i} b", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    warc.write_whole_files(warc.page_records(pages.coalesce(2), "2024-01-01T00:00:00Z"), str(tmp_path / "whole"))
    warc.split_members(str(tmp_path / "whole"), str(tmp_path / "split"), spark)
    got = {r.page_id: r for r in warc.read_records(str(tmp_path / "split"), spark).collect()}
    assert len(got) == len(html)
    for i, h in enumerate(html):
        data = (h or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (got[i].record_type, got[i].refers_to) == (("revisit", 7) if i in (5, 6) else ("response", None))
        assert i in (5, 6) or bytes(got[i].payload) == data
    for file in (tmp_path / "split" / "records").glob("*/part-*"):
        assert gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1")


def test_archives_of_odd_pages(spark, tmp_path):
    schema = "page_id long, url string, html string"
    rows = [(None, None, "n" * 1200), (None, "u", None), *((i, "u", str(random.Random(i).random()) * 60) for i in range(20))]
    for name, pages in (("odd", spark.createDataFrame(rows, schema).coalesce(1)), ("none", spark.createDataFrame([], schema))):
        warc.write_whole_files(warc.page_records(pages, "2024-01-01T00:00:00Z"), str(tmp_path / name))
        warc.split_members(str(tmp_path / name), str(tmp_path / f"{name}-split"), spark, archive_bytes=2000)
        got = [(r.page_id, bytes(r.payload).decode()) for r in warc.read_records(str(tmp_path / f"{name}-split"), spark).collect()]
        assert sorted(got, key=repr) == (sorted(((i, h or "") for i, _, h in rows), key=repr) if name == "odd" else [])
    assert len(list((tmp_path / "odd-split" / "records").glob("archive=*"))) > 1
