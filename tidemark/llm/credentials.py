"""Credentials in documents, including parts that only mean something together.

Some texts are credentials on their own (a labelled password, a cloud access
identifier, a long hexadecimal key).  Others are weak: a bare 40-character
token, an account name or a web address is usually harmless, but not beside its
counterpart.  Weak candidates are reported only when complementary parts lie
within the same scope of text: an account needs a secret, a token needs an
identifier, and an address needs both.  Parts are matched by an interval join:
each looks only at summaries of its own stretch of text and the two beside it,
so a document with thousands of parts never pairs them all.

Everything here is DataFrame expressions; no Python runs on the executors.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import materialize

#: Strong kinds in their order: pattern, and the fewest characters of a match (``assign``: of its value).
#: The first letters ahead of a list of names change no match; they spare trying every name at every place.
STRONG = {
    "assign": (r"""(?=[PSTApsta])(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
    "access": (r"AKIA[A-Z0-9]+", 20),
    "hex": (r"[0-9a-f]{24,}", 24),  # shorter runs never count, so they need not be matched
}
#: Weak kinds: pattern and role.
WEAK = {
    "login": (r"(?=[ULCAulca])(?i:user(?:name)?|login|client_?id|account_?id)\x20*[:=]\x20*[\"']?[A-Za-z0-9._@-]{3,}", "identifier"),
    "key": (r"(?<![A-Za-z0-9+/=_-])(?=[A-Za-z+/]*[0-9])(?=[^A-Z]*[A-Z])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])", "secret"),
    "endpoint": (r"https?://[A-Za-z0-9.-]+(?::[0-9]+)?(?:/[A-Za-z0-9._/-]*)?", "endpoint"),
}
ROLES = {"assign": "secret", "access": "identifier", "hex": "secret"} | {k: role for k, (_, role) in WEAK.items()}
ORDER = {kind: i for i, kind in enumerate([*STRONG, *WEAK])}
_SPAN = "struct<start:int,rank:int,end:int,kind:string>"


#: Code points in the pieces that a text is cut into before parts of it are read.
_PIECE = 512


def _with(value: Column, body) -> Column:
    """``body(value)``, with ``value`` computed once however often the body names it."""
    return F.transform(F.array(value), body)[0]


def running(values: Column, combine, levels: int = 2, width: int = 64) -> Column:
    """Each entry of an array of integers combined with all before it, such as running sums; it starts from 0.

    Arrays cannot grow in place, so appending entries one by one would take time
    with the square of their number.  Blocks of ``width`` entries are combined on
    their own instead, then the blocks' results, and both are put together.
    """
    if not levels:
        return F.aggregate(values, F.array().cast("array<int>"), lambda done, x: F.concat(done, F.array(
            combine(F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0)), x))))

    def joined(blocks: Column) -> Column:
        lasts = F.transform(blocks, lambda block: F.coalesce(F.try_element_at(block, F.lit(-1)), F.lit(0)))
        return _with(running(lasts, combine, levels - 1, width), lambda totals: F.flatten(F.transform(
            blocks, lambda block, i: _with(F.coalesce(F.try_element_at(totals, F.nullif(i, F.lit(0))), F.lit(0)),
                                           lambda before: F.transform(block, lambda x: combine(before, x))))))

    return _with(values, lambda all_: _with(F.transform(
        F.sequence(F.lit(0), F.floor(F.greatest(F.size(all_) - 1, F.lit(0)) / width).cast("int")),
        lambda i: running(F.slice(all_, i * width + 1, F.lit(width)), combine, 0)), joined))


def _spans(text: Column, kind: str, pattern: str, least: int) -> Column:
    """Spans of one kind in code points: the matches, placed by the lengths of the pieces between them."""
    gaps = F.transform(F.split(text, pattern, -1), F.char_length)
    hits = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda hit: F.struct(
        F.char_length(hit).alias("size"),
        F.char_length(F.regexp_extract(hit, pattern, 1) if kind == "assign" else hit).alias("counted")))

    def placed(parts: Column) -> Column:
        ends = running(F.transform(parts, lambda p: p["gap"] + F.coalesce(p["hit"]["size"], F.lit(0))), lambda a, b: a + b)
        return F.filter(F.zip_with(parts, ends, lambda p, end: F.when(p["hit"]["counted"] >= least, F.struct(
            (end - p["hit"]["size"]).alias("start"), F.lit(ORDER[kind]).alias("rank"), end.alias("end"),
            F.lit(kind).alias("kind")))), lambda span: span.isNotNull())

    return F.when(text.rlike(pattern), _with(F.arrays_zip(gaps.alias("gap"), hits.alias("hit")), placed)).otherwise(
        F.array().cast(f"array<{_SPAN}>"))


def _linked(parts: DataFrame, scope: int) -> DataFrame:
    """The weak parts ``(doc_id, row_hash, role, weak, span)`` whose complementary roles lie within ``scope`` characters."""
    placed = parts.withColumn("cell", F.floor(F.col("span.start") / scope))
    summary = placed.groupBy("doc_id", "row_hash", "cell", "role").agg(
        F.min("span.start").alias("lowest"), F.max("span.start").alias("highest"))
    near = placed.where("weak").withColumn("own", F.col("cell")).withColumn(
        "cell", F.explode(F.sequence(F.col("cell") - 1, F.col("cell") + 1))).withColumnRenamed("role", "own_role")
    start = F.col("span.start")
    within = F.when(F.col("cell") < F.col("own"), F.col("highest") >= start - scope).when(
        F.col("cell") > F.col("own"), F.col("lowest") <= start + scope).otherwise(True)
    met = near.join(summary, ["doc_id", "row_hash", "cell"]).where(within).groupBy(
        "doc_id", "row_hash", "own_role", "span").agg(
        F.max((F.col("role") == "identifier").cast("int")).alias("identifier"),
        F.max((F.col("role") == "secret").cast("int")).alias("secret"))
    return met.where("(own_role = 'secret' or secret = 1) and (own_role = 'identifier' or identifier = 1)")


def find_secrets(docs: DataFrame, scope: int = 400) -> DataFrame:
    """``docs`` with two more columns, ``strong_spans`` and ``secret_spans`` (strong and linked weak ones).

    Spans are structs (start, rank, end, kind) in code points, end exclusive,
    sorted by start and then kind; matches of one kind never overlap.  A null or
    empty text has none.  Input columns with these two names are replaced.
    Repeated rows each get the result of their own text.
    """
    base = docs.drop("strong_spans", "secret_spans")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    strong = F.array_sort(F.concat(*[_spans(text, k, p, n) for k, (p, n) in STRONG.items()]))

    weak = F.concat(*[_spans(F.col("text"), k, p, 1) for k, (p, _) in WEAK.items()])
    has_weak = reduce(or_, [F.col("text").rlike(p) for p, _ in WEAK.values()])
    parts = docs.select(F.coalesce("doc_id", F.lit(-1)).alias("doc_id"), F.xxhash64("doc_id", "text").alias("row_hash"),
                        text.alias("text")).where(has_weak)
    parts = parts.select("doc_id", "row_hash", F.explode(F.concat(
        weak, *[_spans(F.col("text"), k, p, n) for k, (p, n) in STRONG.items()])).alias("span"))
    role = F.element_at(F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair]), F.col("span.kind"))
    parts = materialize(parts.distinct())  # few rows, read twice
    linked = _linked(parts.withColumn("role", role).withColumn("weak", F.col("span.rank") >= len(STRONG)), scope)
    more = linked.groupBy("doc_id", "row_hash").agg(F.collect_list("span").alias("spans")).alias("linked_parts")
    joined = base.withColumn("strong_spans", strong).alias("scanned").join(
        more, (F.coalesce("scanned.doc_id", F.lit(-1)) == F.col("linked_parts.doc_id"))
        & (F.xxhash64("scanned.doc_id", "scanned.text") == F.col("linked_parts.row_hash")), "left")
    return joined.select("scanned.*", F.when(F.col("linked_parts.spans").isNull(), F.col("scanned.strong_spans")).otherwise(
        F.array_sort(F.concat("scanned.strong_spans", "linked_parts.spans"))).alias("secret_spans"))


def _count(kind: str) -> Column:
    return F.size(F.filter("strong_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def _written(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(spark, folder: str) -> DataFrame:
    """Counts and places of the secrets in every document, with a digest of the strong ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs)
    return found.select("doc_id", *[_count(kind) for kind in STRONG], F.sha2(_written("strong_spans"), 256).alias("base_sha256"),
                        _written("secret_spans").alias("spans"))


def mask_secrets(spark, docs: DataFrame, folder: str, mask: str = "[secret]") -> DataFrame:
    """The documents with every secret replaced by ``mask`` (overlapping ones by a single one)."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    found = find_secrets(docs.select("doc_id", "text", F.struct(F.lit(0), *others).alias("others")))
    size = F.char_length("text")

    def piece(pieces: Column, start: Column, end: Column) -> Column:
        first = F.floor(start / _PIECE).cast("int")
        near = F.slice(pieces, first + 1, F.floor(end / _PIECE).cast("int") - first + 1)
        return F.substring(F.array_join(near, ""), start - first * _PIECE + 1, end - start)

    def kept(spans: Column, covered: Column, pieces: Column) -> Column:
        """The texts before, between and after the spans; ``covered`` holds the furthest end up to each span."""
        parts = F.transform(spans, lambda s, i: F.struct(s["start"].alias("end"), F.coalesce(
            F.try_element_at(covered, F.nullif(i, F.lit(0))), F.lit(0)).alias("start")))
        tail = F.array(F.struct(size.alias("end"), F.element_at(covered, -1).alias("start")))
        return F.transform(F.filter(F.concat(parts, tail), lambda p: p["end"] >= p["start"]),
                           lambda p: piece(pieces, p["start"], p["end"]))

    texts = _with(F.col("secret_spans"), lambda spans: _with(
        running(F.transform(spans, lambda s: s["end"]), F.greatest), lambda covered: _with(
            F.regexp_extract_all("text", F.lit(f"(?s).{{1,{_PIECE}}}"), F.lit(0)),
            lambda pieces: kept(spans, covered, pieces))))
    has_any = F.size("secret_spans") > 0
    masked = found.withColumn("text", F.when(has_any, F.array_join(texts, mask)).otherwise(F.col("text")))
    values = {c: F.col("others")[c] for c in others} | {"doc_id": F.col("doc_id"), "text": F.col("text")}
    if "n_chars" in others:
        values["n_chars"] = F.when(has_any, size.cast("long")).otherwise(values["n_chars"])
    return masked.select(*[values[c].alias(c) for c in docs.columns])
