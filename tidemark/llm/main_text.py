"""Main text of web pages, by labelling every block of a page with a recurrent network.

A page becomes the sequence of its text blocks.  Each block is described by
hashed embeddings of its tag path (tags, classes and ids) and of its words, and
a bidirectional LSTM reads the whole sequence, so that a block is judged with
everything before and after it.  The network is trained with numpy on a bounded
sample of pages whose own markup tells content from the rest; foreign blocks are
added to these pages, and path names are left out at random, so the network also
learns from words and neighbours.  Made-up pages of plain containers join them, so
there is something to learn from whatever the pages look like.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import chunks, split_words

#: Most pages that the training may use.
SAMPLE = 400
SLOTS, PATH_SIZE, WORD_SIZE, STATE = 1 << 12, 12, 6, 12

#: Most blocks of a page, and words of a block, that the training reads.
SAMPLE_BLOCKS, SAMPLE_WORDS = 500, 60
#: Most blocks that are labelled at once, unless one page has more.
GRID = 1 << 14
#: Levels of a block's path that are told to the network: the outermost and the innermost ones.
OUTER_LEVELS, INNER_LEVELS = 8, 24

_OPENING = re.compile(r"<(?=[A-Za-z/!?])")
#: A tag, comment or declaration from its "<" on.  Nothing is read twice, so broken markup costs no more than other.
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>|<[^>]*+>""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Elements whose content is never text of the page.
HIDDEN = {"script", "style", "template", "title", "noscript", "textarea", "svg", "iframe"}
#: Elements inside a line of text; all others begin and end a block.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr".split())
EMPTY = set("area base col embed hr input link meta param source track".split())
#: Elements, and parts of class names and ids, that mark what is not the article.
OUTSIDE_TAGS = set("nav header footer aside form menu dialog head select button".split())
OUTSIDE_NAMES = ("ad ads advert advertisement banner breadcrumb comment comments consent cookie cookies disqus footer form "
                 "header login menu modal nav navbar navigation newsletter notice notices pagination popup promo related "
                 "replies reply search share sidebar social sponsor sponsored subscribe widget").split()
INSIDE = {"article", "main"}


def blocks_of(page: str) -> list[tuple[list[str], str]]:
    """The page's text blocks in order: names on the path (outermost first, each tag followed by its classes), and text.

    Character references are decoded, and white space becomes single spaces.  A
    tag that the page never ends takes the rest with it, as in browsers.
    """
    found, path, pieces, at = [], [], [], 0
    opened: dict[str, list[int]] = {}  # places on the path of each tag

    def flush() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            levels = path if len(path) <= OUTER_LEVELS + INNER_LEVELS else path[:OUTER_LEVELS] + path[-INNER_LEVELS:]
            found.append(([name for names in levels for name in names], text))

    def leave(place: int) -> None:
        for names in path[place:]:
            opened[names[0]].pop()
        del path[place:]

    while at < len(page):
        start = _OPENING.search(page, at)
        pieces.append(page[at:start.start() if start else len(page)])
        tag = _TAG.match(page, start.start()) if start else None
        if not tag:
            break
        at, name = tag.end(), (tag[2] or "").lower()
        if not name:
            continue
        if name in HIDDEN:
            if not tag[1]:
                close = re.compile(rf"</{name}\s*>", re.I).search(page, at)
                at = close.end() if close else len(page)
        elif name in INLINE:
            if name == "br":
                pieces.append(" ")
        else:
            flush()
            if tag[1]:
                if opened.get(name):
                    leave(opened[name][-1])
            elif name not in EMPTY:
                if path and path[-1][0] in ("p", "li") and (path[-1][0] == "p" or name == "li"):
                    leave(len(path) - 1)  # these close without an end tag
                named = " ".join(filter(None, (x for m in _NAMES.findall(tag[3]) for x in m))).lower()
                opened.setdefault(name, []).append(len(path))
                path.append([name, *re.findall(r"[a-z]+", named)])
    flush()
    return found


def marked(path: list[str]) -> int | None:
    """1 where the markup says that a block belongs to the article, 0 where it says otherwise, None if it says nothing."""
    inside = bool(INSIDE & set(path))
    outside = (OUTSIDE_TAGS | set(OUTSIDE_NAMES)) - ({"header"} if inside else set())
    return 0 if outside & set(path) else 1 if inside else None


def _slots(blocks: list[tuple[list[str], str]]):
    """Hashed names and words of all blocks, each with the begin of every block's part (an empty one has slot 0)."""
    parts = []
    for texts in ([" ".join(p) or "-" for p, _ in blocks], [t for _, t in blocks]):
        words = split_words(pa.array(texts, pa.large_string()))[0]
        parts += [(words.key % np.uint64(SLOTS)).astype(np.int64), words.bounds]
    return parts


class Labeller:
    """Embeddings, one LSTM per direction, and a logistic output for every block."""

    def __init__(self, seed: int = 5):
        rng, size = np.random.default_rng(seed), PATH_SIZE + WORD_SIZE + 1
        self.w = {"path": rng.normal(0, 0.3, (SLOTS, PATH_SIZE)), "word": rng.normal(0, 0.1, (SLOTS, WORD_SIZE)),
                  "out": rng.normal(0, 0.3, 2 * STATE), "base": np.zeros(1)}
        for d in "fb":
            self.w[d] = rng.normal(0, 0.25, (size + STATE + 1, 4 * STATE))
        self.memory = {k: np.full(v.shape, 1e-4) for k, v in self.w.items()}

    def inputs(self, slots) -> np.ndarray:
        names, name_at, words, word_at = slots
        path = np.add.reduceat(self.w["path"][names], name_at[:-1]) / np.sqrt(np.diff(name_at))[:, None]
        word = np.add.reduceat(self.w["word"][words], word_at[:-1]) / np.diff(word_at)[:, None]
        return np.hstack([path, word, np.log1p(np.diff(word_at))[:, None] / 5])

    def run(self, x: np.ndarray, d: str, learning: bool):
        """States of one direction over ``x`` (page, block, feature), and for learning what the way back needs."""
        h = c = np.zeros((len(x), STATE))
        kept, states = [], np.zeros((*x.shape[:2], STATE))
        for t in range(x.shape[1]):
            row = np.hstack([x[:, t], h, np.ones((len(x), 1))])
            z = row @ self.w[d]
            i, f, o = (1 / (1 + np.exp(-z[:, k * STATE:(k + 1) * STATE])) for k in range(3))
            g, old = np.tanh(z[:, 3 * STATE:]), c
            c = f * old + i * g
            h = o * np.tanh(c)
            states[:, t] = h
            if learning:
                kept.append((row, i, f, o, g, old, c))
        return states, kept

    def back(self, kept, dh_out: np.ndarray, d: str):
        """Gradients of one direction's weights and inputs."""
        dw, dx = np.zeros_like(self.w[d]), []
        dh = dc = np.zeros((len(dh_out), STATE))
        for t in range(len(kept) - 1, -1, -1):
            row, i, f, o, g, old, c = kept[t]
            dh, top = dh + dh_out[:, t], np.tanh(c)
            dc = dc + dh * o * (1 - top**2)
            dz = np.hstack([dc * g * i * (1 - i), dc * old * f * (1 - f), dh * top * o * (1 - o), dc * i * (1 - g**2)])
            dw += row.T @ dz
            drow = dz @ self.w[d].T
            dx.append(drow[:, :-STATE - 1])
            dh, dc = drow[:, -STATE - 1:-1], dc * f
        return dw, np.stack(dx[::-1], 1)

    def move(self, name: str, gradient: np.ndarray, rate: float = 0.05) -> None:
        gradient = np.clip(gradient, -1, 1)
        self.memory[name] += gradient**2
        self.w[name] -= rate * gradient / np.sqrt(self.memory[name])

    def _layout(self, pages):
        """Block numbers as a padded (page, place) grid, the same backwards, and which places are real."""
        sizes = np.array([len(p) for p in pages])
        begin, place = np.cumsum(sizes) - sizes, np.arange(sizes.max())
        real = place < sizes[:, None]
        ahead = np.where(real, begin[:, None] + place, 0)
        return ahead, np.where(real, begin[:, None] + sizes[:, None] - 1 - place, 0), real

    def forward(self, pages, learning: bool = False):
        blocks, (ahead, behind, real) = [b for page in pages for b in page], self._layout(pages)
        slots = _slots(blocks) if learning else None
        x = self.inputs(slots) if learning else np.concatenate(
            [self.inputs(_slots(blocks[a:a + 4096])) for a in range(0, len(blocks), 4096)])
        (hf, kf), (hb, kb) = self.run(x[ahead], "f", learning), self.run(x[behind], "b", learning)
        states = np.zeros((len(x), 2 * STATE))
        states[ahead[real], :STATE], states[behind[real], STATE:] = hf[real], hb[real]
        return 1 / (1 + np.exp(-(states @ self.w["out"] + self.w["base"]))), (slots, ahead, behind, real, x, states, kf, kb)

    def learn(self, pages, labels: np.ndarray, weight: np.ndarray) -> None:
        """One step on the cross-entropy of all labelled blocks (``weight`` is 0 for the others)."""
        score, (slots, ahead, behind, real, x, states, kf, kb) = self.forward(pages, learning=True)
        error = (score - labels) * weight / max(weight.sum(), 1)
        dstates, dx = error[:, None] * self.w["out"], np.zeros_like(x)
        for d, order, kept, part in (("f", ahead, kf, slice(0, STATE)), ("b", behind, kb, slice(STATE, None))):
            dw, din = self.back(kept, dstates[order][:, :, part] * real[:, :, None], d)
            np.add.at(dx, order[real], din[real])
            self.move(d, dw)
        self.move("out", states.T @ error)
        self.move("base", np.array([error.sum()]))
        for name, (at, begin), columns, power in (("path", slots[:2], slice(0, PATH_SIZE), 0.5),
                                                  ("word", slots[2:], slice(PATH_SIZE, PATH_SIZE + WORD_SIZE), 1)):
            size = np.diff(begin)
            gradient = np.zeros_like(self.w[name])
            np.add.at(gradient, at, np.repeat(dx[:, columns] / size[:, None]**power, size, axis=0))
            self.move(name, gradient)


def _varied(page, rng: np.random.Generator):
    """A training copy of ``page``: foreign blocks put in at random, some path names left out; and its labels."""
    rows = [(path, text, marked(path)) for path, text in page]
    words = [w for _, text, _ in rows[:20] for w in text.split()[:30]]
    for _ in range(rng.integers(0, 4)):
        at = int(rng.integers(0, len(rows) + 1))
        around = [n for n in (rows[min(at, len(rows) - 1)][0][:3])]
        name = str(rng.choice(OUTSIDE_NAMES if rng.random() < 0.7 else sorted(OUTSIDE_TAGS)))
        tags = [name] if name in OUTSIDE_TAGS else [str(rng.choice(["div", "section", "ul", "p"])), name]
        for _ in range(rng.integers(1, 4)):
            text = " ".join(rng.choice(words, rng.integers(1, 40)))
            rows.insert(at, ([*around, *tags, str(rng.choice(["p", "div", "li", "span"]))], text, 0))
    if rng.random() < 0.3:
        rows = [([n for n in path if rng.random() > 0.1] or path, text, label) for path, text, label in rows]
    return [(p, t) for p, t, _ in rows], [label for _, _, label in rows]


def made_page(rng: np.random.Generator) -> list[tuple[list[str], str, int]]:
    """A made-up page of plain containers: short lines, an article of long ones, short lines again; and its labels."""
    def text(low: int, high: int) -> str:
        return " ".join(map(str, rng.integers(0, 5000, rng.integers(low, high))))  # any words will do

    def furniture(most: int) -> list[tuple[list[str], str, int]]:
        names = [str(rng.choice(OUTSIDE_NAMES))] if rng.random() < 0.4 else []
        tag = str(rng.choice(["div", "li", "p", "span"]))
        return [(["html", "body", "div", *names, tag], text(1, 5), 0) for _ in range(rng.integers(0, most))]

    tag, around = str(rng.choice(["div", "p"])), ["html", "body", *["div"] * rng.integers(0, 4)]
    title = [([*around, str(rng.choice(["h1", "h2"]))], text(3, 10), 1)] if rng.random() < 0.7 else []
    body = [([*around, tag], text(12, 60), 1) for _ in range(rng.integers(1, 12))]
    return [*furniture(9), *furniture(5), *title, *body, *furniture(5), *furniture(6)]


def train(parsed: list[list[tuple[list[str], str]]], steps: int = 400, batch: int = 16, made: int = 3, seed: int = 3) -> Labeller:
    """Fit a labeller on pages, given as blocks, whose markup names an article and something else.

    ``made`` of the pages in each step are made up; all are where no page has such markup.
    """
    parsed = [p for p in parsed if {0, 1} <= {marked(path) for path, _ in p}]
    rng, model = np.random.default_rng(seed), Labeller()
    for _ in range(steps):
        chosen = [_varied(parsed[i], rng) for i in rng.integers(0, len(parsed), batch - made)] if parsed else []
        while len(chosen) < batch:
            page = made_page(rng)
            chosen.append(([(p, t) for p, t, _ in page], [label for _, _, label in page]))
        labels = [label for _, page in chosen for label in page]
        model.learn([page for page, _ in chosen], np.array([x or 0 for x in labels], float),
                    np.array([x is not None for x in labels], float))
    model.memory = {}
    return model


def main_text(pages: list[str], model: Labeller) -> list[str]:
    """The article text of each page: its blocks in order, one per line."""
    parsed = [blocks_of(p) for p in pages]
    out = [""] * len(pages)
    full = sorted((i for i, p in enumerate(parsed) if p), key=lambda i: len(parsed[i]))
    while full:
        few = 1
        while few < len(full) and (few + 1) * len(parsed[full[few]]) <= GRID:
            few += 1
        part, full = full[:few], full[few:]
        scores = iter(model.forward([parsed[i] for i in part])[0] >= 0.5)
        for i in part:
            out[i] = "\n".join(text for (_, text), keep in zip(parsed[i], scores) if keep)
    return out


def _sample_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first blocks of each page and their first words, as JSON: enough to learn from, and bounded."""
    for batch in batches:
        rows = [json.dumps([(p, " ".join(t.split(" ", SAMPLE_WORDS)[:SAMPLE_WORDS])) for p, t in blocks_of(page)[:SAMPLE_BLOCKS]])
                for page in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("draw"), pa.array(rows, pa.string())], ["draw", "blocks"])


def extract_main_text(pages: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``pages`` without ``html`` but with ``text``, the article of each page.

    ``html`` may be null or empty (then ``text`` is empty), and other columns stay
    as they are; an input column named text is replaced.  At most ``sample`` pages,
    drawn by a hash of their content, are used for training.
    """
    pages = pages.drop("text").withColumn("html", F.coalesce(F.col("html").cast("string"), F.lit("")))
    drawn = pages.where("html <> ''").select("html", F.xxhash64("html").alias("draw"))
    chosen = drawn.select("draw").distinct().orderBy("draw").limit(sample)
    found = drawn.join(F.broadcast(chosen), "draw").mapInArrow(_sample_blocks, "draw long, blocks string").groupBy("draw").agg(
        F.max("blocks").alias("blocks"))
    model = train([json.loads(r.blocks) for r in sorted(found.collect())])
    shared = pages.sparkSession.sparkContext.broadcast(model)  # under 1 MB, whatever the data

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "html"):
                text = pa.array(main_text(part.column("html").to_pylist(), shared.value), pa.string())
                rest = [n for n in part.schema.names if n != "html"]
                yield pa.RecordBatch.from_arrays([*[part.column(n) for n in rest], text], [*rest, "text"])

    return pages.mapInArrow(run, pages.drop("html").schema.add("text", "string"))


def page_texts(spark, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
