"""Main text of web pages by a recurrent block labeller.

A page is read as the sequence of its text blocks. A bidirectional LSTM sees each
block's tag path and words as hashed vectors, together with all blocks before and
after it, and tells article text from menus, notices and other furniture.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsense.llm.lstm import Weights, probabilities, train
from reelsense.llm.tables import read
from reelsense.llm.words import WordHasher, slices

TRAINING_PAGES = 400
PATH_WIDTH, WORD_WIDTH = 32, 16
BLOCKS_AT_ONCE = 50_000

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("""a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp
small span strike strong sub sup time tt u var wbr""".split())
NOT_IN_PATHS = INLINE | {"html", "body"}
NO_TEXT = {"script", "style", "template", "noscript", "title", "iframe", "svg"}
# Nothing inside one of these ends an element outside it.
CLOSED = set("table td th caption template object button".split())
# A new one of these ends an open paragraph.
BOXES = set("""address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre search section summary table ul""".split())
NOT_INLINE = CLOSED | BOXES
LIST_EDGES = NOT_INLINE - {"address", "div", "p"}
LISTS = CLOSED | {"ol", "ul"}
TABLE_PARTS = set("table caption thead tbody tfoot tr td th".split())
# A new one of these ends the last open one of the named elements, unless an edge lies between.
SELF_ENDING = {
    "li": ({"li"}, LIST_EDGES), "dt": ({"dt", "dd"}, LIST_EDGES), "dd": ({"dt", "dd"}, LIST_EDGES),
    "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}), "tr": ({"tr"}, {"table"}),
    **dict.fromkeys(("thead", "tbody", "tfoot"), ({"thead", "tbody", "tfoot"}, {"table"})),
    "option": ({"option"}, CLOSED | {"select"}),
}

# Names of elements, classes and ids that hold article text or page furniture; they label the training pages.
ARTICLE = {"article", "main", "content", "post", "story", "section"}
FURNITURE = set("""nav header footer aside form menu sidebar ad ads advert banner cookie notice comment
comments promo share related newsletter breadcrumb""".split())
FURNITURE_TAGS = {"nav", "header", "footer", "aside", "form", "menu"}
ARTICLE_BOXES = ("main", 'div class="content"', 'div class="post"', 'div id="story"', "section")


@lru_cache(maxsize=10_000)
def _name_vector(name: str) -> np.ndarray:
    return np.random.default_rng(zlib.crc32(name.encode())).choice((-0.5, 0.5), PATH_WIDTH)


class Path:
    """The elements around a block, from the nearest one named as article or furniture on.

    Each element is a tag with its class and id words. A path extends the one around it, so
    deep pages cost no more than flat ones. ``box`` is its first element, ``vector`` the sum of
    all hashed words.
    """

    def __init__(self, outer: Path | None = None, names: tuple[str, ...] = ()) -> None:
        starts = outer is None or not outer.box or not (ARTICLE | FURNITURE).isdisjoint(names)
        self.outer, self.names = None if starts else outer, names
        self.box = names if starts else outer.box
        self.vector = sum(map(_name_vector, names), np.zeros(PATH_WIDTH) if starts else outer.vector)

    def __iter__(self) -> Iterator[tuple[str, ...]]:
        chain, path = [], self
        while path is not None and path.names:
            chain.append(path.names)
            path = path.outer
        return reversed(chain)


class Blocks(HTMLParser):
    """Collects (path, text) for each block.

    What html and body are called describes the page, not a block, and is left out of paths.
    """

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, Path, bool]] = []  # tag, path, and whether its text is hidden
        self.number: Counter[str] = Counter()  # of open elements by tag
        self.text: list[str] = []
        self.blocks: list[tuple[Path, str]] = []
        self.feed(html)
        self.close()
        self._end_block()

    def _around(self) -> tuple[Path, bool]:
        return self.open[-1][1:] if self.open else (OUTSIDE, False)

    def _end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((self._around()[0], text))
        self.text = []

    def _close(self, tags: set[str], edges: set[str]) -> None:
        """End the last open element of ``tags`` with all inside it, unless an edge lies between."""
        if not any(self.number[tag] for tag in tags):
            return
        for i in reversed(range(len(self.open))):
            if self.open[i][0] in tags:
                self.number.subtract(tag for tag, _, _ in self.open[i:])
                del self.open[i:]
                return
            if self.open[i][0] in edges:
                return

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """HTML has no marked sections: what begins like one is a comment up to the next '>'."""
        return self.parse_bogus_comment(i, report)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag not in INLINE:
            self._end_block()
        if tag in SELF_ENDING:
            self._close(*SELF_ENDING[tag])
        if tag in BOXES:
            self._close({"p"}, CLOSED)
        if tag not in VOID:
            path, hidden = self._around()
            if tag not in NOT_IN_PATHS:
                names = " ".join(v for k, v in attrs if k in ("class", "id") and v)
                path = Path(path, (tag, *names.lower().replace("-", " ").replace("_", " ").split()))
            self.open.append((tag, path, hidden or tag in NO_TEXT))
            self.number[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        if tag in INLINE:
            edges = NOT_INLINE
        elif tag in TABLE_PARTS:
            edges = {"table"}
        else:
            edges = LISTS if tag == "li" else CLOSED
        self._close({tag}, edges)

    def handle_data(self, data: str) -> None:
        if not self._around()[1]:
            self.text.append(data)


OUTSIDE = Path()


def block_vectors(pages: list[list[tuple]], hasher: WordHasher) -> list[np.ndarray]:
    """One row per block of each page: hashed tag path, hashed words, and length."""
    blocks = [b for page in pages for b in page]
    words, first = hasher.words([text.encode("utf-8", "replace") for _, text in blocks])
    counts = np.diff(first)
    cell = np.repeat(np.arange(len(blocks)), counts) * WORD_WIDTH + (words % np.uint64(WORD_WIDTH)).astype(int)
    sign = 1.0 - 2.0 * (words >> np.uint64(63)).astype(float)
    hashed = np.bincount(cell, sign, minlength=len(blocks) * WORD_WIDTH).reshape(-1, WORD_WIDTH)
    size = np.log1p(counts)[:, None]
    paths = np.array([path.vector for path, _ in blocks]).reshape(-1, PATH_WIDTH)
    hashed /= np.maximum(np.linalg.norm(hashed, axis=1, keepdims=True), 1)
    rows = np.concatenate((paths, hashed, size / 4), 1)
    return np.split(rows, np.cumsum([len(p) for p in pages])[:-1]) if pages else []


def _is_article(path: Path) -> bool:
    return not ARTICLE.isdisjoint(path.box) and FURNITURE.isdisjoint(path.box)


def _is_furniture(path: Path) -> bool:
    return not FURNITURE.isdisjoint(path.box)


def _unfamiliar(rng: np.random.Generator) -> str:
    """The start of a box that tells nothing of what it holds: no name, or one never seen before."""
    name = "".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), rng.integers(3, 9)))
    return ("div", f'div class="{name}"', f'div id="{name}"', f'div class="{name} {name[::-1]}"')[rng.integers(4)]


def training_pages(htmls: list[str], seed: int = 5) -> list[tuple[str, str]]:
    """Pairs of a page whose boxes' names give the labels and the same page as the labeller sees it.

    Every page comes as it is and in variants: its article in another box, the old surroundings
    kept or dropped, and further furniture in front of, inside and after the article. In most
    variants the labeller sees the article in a box of unfamiliar name, at times within
    a form that holds the whole page, so that it learns to go by words and neighbours.
    """
    rng, out = np.random.default_rng(seed), []
    names = sorted(FURNITURE)
    for html in htmls:
        out.append((html, html))
        start, end = html.find("<article"), html.rfind("</article>")
        if start < 0 or end < start:
            continue
        inside = html[html.find(">", start) + 1:end]
        menu = " ".join(t for _, t in Blocks(html[:start]).blocks)
        # furniture can be short like a menu or run to whole sentences like a reader comment
        sentences = " ".join(re.sub("<[^>]*>", " ", inside).split()[5:60])
        for familiar in (True, False, False):
            extra = []
            for _ in range(3):
                name, text = names[rng.integers(len(names))], (menu, sentences)[rng.integers(2)]
                tag = f"<{name}>" if name in FURNITURE_TAGS and rng.random() < 0.5 else f'<div class="{name}">'
                extra.append(f"{tag}<p>{text}</p></{tag[1:].split()[0].rstrip('>')}>" if rng.random() < (0.6 if familiar else 0.3) else "")
            before, after = (html[:start], html[end + len("</article>"):]) if not familiar or rng.random() < 0.5 else ("<body>", "")
            boxes = [ARTICLE_BOXES[rng.integers(len(ARTICLE_BOXES))]] * 2
            if not familiar:
                boxes[1] = _unfamiliar(rng)
            form = "" if familiar or rng.random() < 0.7 else "<form>"
            out.append(tuple(f"{form * (i > 0)}{before}{extra[0]}<{box}>{inside}{extra[1]}</{box.split()[0]}>{extra[2]}{after}"
                             for i, box in enumerate(boxes)))
    return out


def _with_article(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hashes of the pages that have a recognised article box."""
    for b in slices(batches, "html"):
        known = [any(_is_article(path) for path, _ in Blocks(h).blocks) for h in b["html"].to_pylist()]
        yield pa.RecordBatch.from_arrays([b["hash"].filter(pa.array(known, pa.bool_()))], names=["hash"])


def _sample(hashed: DataFrame) -> list[int]:
    """The smallest hashes of at most TRAINING_PAGES pages with a recognised article box.

    Hashes are spread evenly, so where some pages have none, a wider range of hashes is
    read until there are enough or no page is left.
    """
    first = hashed.select("hash").distinct().orderBy("hash").limit(TRAINING_PAGES).collect()
    lowest, highest = -2**63, 2**63 - 1
    start, end = lowest, first[-1].hash if len(first) == TRAINING_PAGES else highest
    found: list[int] = []
    while first:
        rows = (hashed.filter(F.col("hash").between(start, end)).mapInArrow(_with_article, "hash long")
                .distinct().orderBy("hash").limit(TRAINING_PAGES - len(found)).collect())
        found += [r.hash for r in rows]
        if len(found) == TRAINING_PAGES or end == highest:
            break
        wider = min(8.0, 1.2 * TRAINING_PAGES / max(1, len(found)))
        start, end = end + 1, min(highest, lowest + int((end - lowest) * wider) + 1)
    return found


def fit(pages: DataFrame) -> Weights | None:
    """Train on at most TRAINING_PAGES pages, chosen by hash; None if no page has a recognised article box."""
    hashed = pages.filter("html is not null").select(F.xxhash64("html").alias("hash"), "html")
    # only hashes are sorted; the pages themselves follow once the sample is known
    chosen = _sample(hashed)
    if not chosen:
        return None
    rows = hashed.filter(F.col("hash").isin(chosen)).groupBy("hash").agg(F.min("html").alias("html")).orderBy("hash").collect()
    pairs = [(Blocks(named).blocks, Blocks(seen).blocks) for named, seen in training_pages([r.html for r in rows])]
    pairs = [(named, seen) for named, seen in pairs if seen and len(named) == len(seen)]
    labels = [np.array([_is_article(path) for path, _ in named], float) for named, _ in pairs]
    return train(block_vectors([seen for _, seen in pairs], WordHasher()), labels)


def unboxed_text(html: str) -> str:
    """All blocks outside furniture: the text of a page where nothing could be learned."""
    return "\n".join(text for path, text in Blocks(html).blocks if not _is_furniture(path))


def main_texts(htmls: list[str], weights: Weights, hasher: WordHasher) -> list[str]:
    """The article blocks of each page, joined by line breaks."""
    pages = [Blocks(h).blocks for h in htmls]
    texts = [""] * len(pages)
    order = sorted((i for i, p in enumerate(pages) if p), key=lambda i: len(pages[i]))
    while order:
        # pages of like length run together, a very long one alone
        n = max(1, min(len(order), BLOCKS_AT_ONCE // len(pages[order[-1]])))
        group, order = order[-n:], order[:-n]
        vectors = block_vectors([pages[i] for i in group], hasher)
        for i, p in zip(group, probabilities(weights, vectors), strict=True):
            texts[i] = "\n".join(text for (_, text), x in zip(pages[i], p, strict=True) if x > 0.5)
    return texts


def _extractor(weights: Weights | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for b in slices(batches, "html"):
            htmls = [h or "" for h in b["html"].to_pylist()]
            texts = main_texts(htmls, weights, hasher) if weights else [unboxed_text(h) for h in htmls]
            yield pa.RecordBatch.from_arrays(
                [b["page_id"], b["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"])
    return extract


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every row of ``pages`` (page_id, url, html).

    White space inside a block becomes one space and blocks are joined by line breaks.
    A null or empty page gives an empty text.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    return rows.mapInArrow(_extractor(fit(rows)), "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read(spark, tables_dir, "pages"))
