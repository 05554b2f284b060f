"""Main text of web pages by a recurrent block labeller.

A page is read as the sequence of its text blocks. Each block is described by the tags, classes and ids
above it and by its hashed words. A bidirectional LSTM in numpy labels every block with the
whole page in view, so a block is judged by where it stands as well as by what it holds.
"""

from __future__ import annotations

import random
import re
import zlib
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logmill.llm.text import small_batches

INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q s samp small span strike "
             "strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
UNSEEN = {"script", "style", "template", "noscript"}

PATH_BUCKETS, WORD_BUCKETS, HIDDEN = 256, 16, 16
FEATURES = PATH_BUCKETS + WORD_BUCKETS + 3
SAMPLE_PAGES = 200     # pages that training reads at most
LAYOUTS = 6            # layouts made of each of them
EPOCHS = 6
BATCH_BLOCKS = 10_000  # blocks labelled at once


class Blocks(HTMLParser):
    """Collects text blocks: the names above each and its text with white space collapsed."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, list[str]]] = []
        self.parts: list[str] = []
        self.linked = self.hidden = self.links = 0
        self.found: list[tuple[list[str], str, float]] = []
        self.feed(html)
        self.close()
        self.flush()

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.found.append(([name for _, names in self.open for name in names], text, min(self.linked / len(text), 1.0)))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in UNSEEN:
            self.hidden += 1
        elif tag in INLINE:
            self.links += tag == "a"
            self.parts += " " * (tag == "br")
        else:
            self.flush()
            if self.open and self.open[-1][0] == tag in ("p", "li", "dt", "dd", "option", "tr", "td", "th") or self.open and self.open[-1][0] == "p":
                self.open.pop()  # these end where the next one starts
            if tag not in VOID:
                marks = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
                self.open.append((tag, [tag, *("." + m for m in re.findall(r"[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", marks).lower()))]))

    def handle_endtag(self, tag: str) -> None:
        if tag in UNSEEN:
            self.hidden = max(self.hidden - 1, 0)
        elif tag in INLINE:
            self.links = max(self.links - (tag == "a"), 0)
        else:
            self.flush()
            if any(tag == name for name, _ in self.open):
                while self.open.pop()[0] != tag:
                    pass

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)
            self.linked += len(data) * (self.links > 0)


def describe(blocks: list[tuple[list[str], str, float]]) -> np.ndarray:
    """A row of features for each block of a page."""
    out = np.zeros((len(blocks), FEATURES), np.float32)
    for row, (names, text, linked) in zip(out, blocks):
        for name in names:
            row[zlib.crc32(name.encode()) % PATH_BUCKETS] = 1
        words = [zlib.crc32(w) for w in text.lower().encode("utf-8", "surrogatepass").split()]
        row[PATH_BUCKETS:-3] = np.bincount([w % WORD_BUCKETS for w in words], minlength=WORD_BUCKETS) / len(words)
        row[-3:] = np.log1p(len(words)) / 5, linked, 1
    return out


class BlockLabeller:
    """One LSTM reads the blocks forwards, one backwards; a logistic layer labels each block."""

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.weights = {k: rng.normal(0, 0.1, s).astype(np.float32) for k, s in
                        (("forward", (FEATURES + HIDDEN, 4 * HIDDEN)), ("backward", (FEATURES + HIDDEN, 4 * HIDDEN)), ("out", (2 * HIDDEN + 1,)))}

    @staticmethod
    def _mirror(x: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Every page's blocks in reverse; what stands behind its end stays there."""
        at = np.arange(x.shape[1])
        at = np.where(at < lengths[:, None], lengths[:, None] - 1 - at, at)
        return np.take_along_axis(x, at[:, :, None], 1)

    @staticmethod
    def _run(x: np.ndarray, w: np.ndarray) -> tuple[np.ndarray, list]:
        h = c = np.zeros((len(x), HIDDEN), np.float32)
        given, out, steps = x @ w[:FEATURES], np.empty((*x.shape[:2], HIDDEN), np.float32), []
        for t in range(x.shape[1]):
            z = given[:, t] + h @ w[FEATURES:]
            gates, new = 1 / (1 + np.exp(-z[:, :3 * HIDDEN])), np.tanh(z[:, 3 * HIDDEN:])
            i, f, o = np.split(gates, 3, 1)
            before, last = c, h
            c = f * c + i * new
            squashed = np.tanh(c)
            out[:, t] = h = o * squashed
            steps.append((last, before, i, f, o, new, squashed))
        return out, steps

    def _label(self, x: np.ndarray, lengths: np.ndarray) -> tuple:
        ahead, back_steps = self._run(self._mirror(x, lengths), self.weights["backward"])
        behind, steps = self._run(x, self.weights["forward"])
        both = np.concatenate([behind, self._mirror(ahead, lengths)], 2)
        return 1 / (1 + np.exp(-(both @ self.weights["out"][:-1] + self.weights["out"][-1]))), both, steps, back_steps

    def label(self, x: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Chance of being main text for each block; pages are padded to one length."""
        return self._label(x, lengths)[0]

    @staticmethod
    def _slopes(x: np.ndarray, w: np.ndarray, steps: list, slope: np.ndarray) -> np.ndarray:
        total, dh, dc = np.zeros_like(w), 0.0, 0.0
        for t in reversed(range(x.shape[1])):
            last, before, i, f, o, new, squashed = steps[t]
            dh = dh + slope[:, t]
            dc = dc + dh * o * (1 - squashed ** 2)
            dz = np.concatenate([dc * new * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - new ** 2)], 1)
            total[:FEATURES] += x[:, t].T @ dz
            total[FEATURES:] += last.T @ dz
            dh, dc = dz @ w[FEATURES:].T, dc * f
        return total

    def fit(self, pages: list[tuple[np.ndarray, np.ndarray]], epochs: int = EPOCHS, batch: int = 32, seed: int = 3) -> BlockLabeller:
        """Adam on the log loss of all blocks; the same pages give the same labeller."""
        rng, count = np.random.default_rng(seed), 0
        moments = {k: (np.zeros_like(w), np.zeros_like(w)) for k, w in self.weights.items()}
        for _ in range(epochs):
            for start in range(0, len(pages), batch):
                rows = [pages[i] for i in rng.integers(0, len(pages), batch)]
                x, lengths = padded([p for p, _ in rows])
                truth, _ = padded([t[:, None] for _, t in rows])
                chance, both, steps, back_steps = self._label(x, lengths)
                error = (chance - truth[:, :, 0]) * (np.arange(x.shape[1]) < lengths[:, None]) / lengths.sum()
                slope = error[:, :, None] * self.weights["out"][:-1]
                slopes = {"out": np.append((error[:, :, None] * both).sum((0, 1)), error.sum()),
                          "forward": self._slopes(x, self.weights["forward"], steps, slope[:, :, :HIDDEN]),
                          "backward": self._slopes(self._mirror(x, lengths), self.weights["backward"], back_steps,
                                                   self._mirror(slope[:, :, HIDDEN:], lengths))}
                count += 1
                for k, g in slopes.items():
                    m, v = moments[k]
                    m += 0.1 * (g - m)
                    v += 0.01 * (g ** 2 - v)
                    self.weights[k] -= (0.01 * (m / (1 - 0.9 ** count)) / (np.sqrt(v / (1 - 0.99 ** count)) + 1e-8)).astype(np.float32)
        return self


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([*map(len, pages)])
    x = np.zeros((len(pages), lengths.max(), pages[0].shape[1]), np.float32)
    for row, page in zip(x, pages):
        row[:len(page)] = page
    return x, lengths


# Names that sites give to the parts of a page, for layouts that training makes up.
BODIES = [["article"], ["main"], ["main", "article"], ["div", ".content"], ["div", ".post", ".body"], ["div", ".entry", ".content"],
          ["div", ".article", ".text"], ["section", ".story"]]
AROUND = {"before": [["nav"], ["nav", "ul", "li"], ["header"], ["div", ".menu", "ul", "li"], ["div", ".breadcrumb"], ["div", ".ad"], ["div", ".ads"],
                     ["div", ".banner"], ["div", ".cookie", ".notice"], ["div", ".notice"], ["aside"], ["div", ".sidebar"], ["div", ".header"],
                     ["head", "title"], ["form"], ["form", ".search"], ["div", ".alert"], ["div", ".consent"], ["div", ".advert"]],
          "inside": [["aside"], ["div", ".ad"], ["div", ".related"], ["div", ".share", ".social"], ["form", ".newsletter"], ["figure", "button"],
                     ["div", ".promo"], ["div", ".advertisement"], ["nav", ".toc"], ["div", ".sponsored"]],
          "after": [["footer"], ["div", ".footer"], ["section", ".comments"], ["div", ".comments", "div", ".comment"], ["div", ".comments", "ul", "li"],
                    ["div", ".comment", ".list", "article"], ["aside"], ["div", ".sidebar"], ["div", ".related"], ["form"], ["div", ".widget"],
                    ["div", ".copyright"], ["section", ".responses"], ["div", ".disqus"], ["div", ".reply"], ["ol", ".comments", "li"]]}
TEXT_TAGS = ["p"] * 8 + ["h1", "h2", "h3", "li", "blockquote", "pre", "td", "div"]


def made_up_layouts(texts: list[str], rng: random.Random) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pages with known labels: the given texts as an article, amid parts that hold similar texts.

    As articles and their surroundings have the same kind of words, position and names decide.
    """
    for _ in range(LAYOUTS):
        top, body, rows = ["html", "body", *rng.choice([[], ["div", ".page"], ["div", ".wrapper"]])], rng.choice(BODIES), []
        part = lambda names, n, above: [((above + names + rng.choice([[], ["p"], ["h3"], ["ul", "li"]]),
                                          " ".join(rng.choice(texts).split()[:rng.choice([1, 2, 5, 40])]) or "x",
                                          float(names[0] == "nav" or rng.random() < 0.2)), 0) for _ in range(n)]
        for names in rng.sample(AROUND["before"], rng.randint(0, 4)):
            rows += part(names, rng.randint(1, 6), ["html"] if names[0] == "head" else top)
        for text in texts[:rng.randint(1, 30)]:
            rows.append(((top + body + [rng.choice(TEXT_TAGS)] * (rng.random() < 0.95), text, float(rng.random() < 0.05)), 1))
            if rng.random() < 0.1:
                rows += part(rng.choice(AROUND["inside"]), rng.randint(1, 3), top + body)
        for names in rng.sample(AROUND["after"], rng.randint(0, 4)):
            rows += part(names, rng.randint(1, 6), top + rng.choice([[], body]))
        yield describe([block for block, _ in rows]), np.array([label for _, label in rows], np.float32)


def fit_labeller(pages: DataFrame, most: int = SAMPLE_PAGES) -> BlockLabeller:
    """A labeller trained on layouts made from the texts of at most ``most`` pages, chosen by a hash."""
    known = pages.select("html", F.xxhash64("html").alias("key")).where("html is not null")
    chosen = known.select("key").distinct().orderBy("key").limit(most)  # few, so only their pages leave the scan
    rows = known.join(F.broadcast(chosen), "key").groupBy("key").agg(F.min("html").alias("html")).orderBy("key").collect()
    rng, texts = random.Random(1), [[text for _, text, _ in Blocks(r["html"]).found] for r in rows]
    made = [layout for own in texts if own for layout in made_up_layouts(rng.sample(own, len(own)), rng)]
    return BlockLabeller().fit(made) if made else BlockLabeller()


def extract_main_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """``pages`` with ``text``: the main-text blocks of the whole ``html``, one to a line.

    Character references are decoded and white space inside a block becomes one space. NULL and
    empty pages, and pages without main text, give an empty text. A column named ``text`` is replaced.
    """
    pages = pages.drop("text")
    at, names = pages.columns.index("html"), pages.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1000):
            found = [Blocks(v.as_py() or "").found for v in batch.column(at)]
            texts, waiting = [""] * len(found), []
            for i in sorted((i for i, blocks in enumerate(found) if blocks), key=lambda i: len(found[i])):
                if waiting and (len(waiting) + 1) * len(found[i]) > BATCH_BLOCKS:
                    label(found, waiting, texts)
                    waiting = []
                waiting.append(i)
            if waiting:
                label(found, waiting, texts)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*names, "text"])

    def label(found: list, rows: list[int], texts: list[str]) -> None:
        chance = labeller.label(*padded([describe(found[i]) for i in rows]))
        for i, own in zip(rows, chance):
            texts[i] = "\n".join(text for (_, text, _), p in zip(found[i], own) if p > 0.5)

    return pages.mapInArrow(run, T.StructType([*pages.schema.fields, T.StructField("text", T.StringType())]))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    texts = extract_main_text(pages, fit_labeller(pages))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
