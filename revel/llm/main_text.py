"""Main text of web pages, told from boilerplate by what a site repeats.

Markup names some parts that are never article text: menus, footers, forms,
adverts, scripts.  What is left of each page becomes a stream of word tokens.
The streams of a host's pages are put into suffix arrays, which show every long
run of words that many of the pages hold.  Blocks that consist mostly of
such runs are template text; the others are kept whole, in page order.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revel.llm.batches import broadcast_if_small, stored, text_slices
from revel.llm.suffix_array import equal_neighbours, sort_suffixes
from revel.llm.url_filter import url_host
from revel.session import scratch_path

#: A quote opens a value only after "=".  No part is tried in two ways, so time follows the length of a page.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)>|<[!?/][^>]*+>", re.S | re.I)
#: Elements that stay inside a line of text.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
             "span strike strong sub sup time tt u var wbr".split())
#: Elements that hold no article text.  A header does inside an article.
ASIDE = set("head nav footer aside form button select dialog iframe menu svg".split())
#: Words of a class, id or role that mark such a part in any element.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies "
    "disclaimer footer menu modal nav navbar navigation newsletter notice popup promo share social sponsor sponsored subscribe "
    "site-footer site-nav main-nav main-menu ad-banner ad-slot cookie-banner cookie-notice cookie-consent share-buttons".split())
#: Those whose parts can hold articles that are not the page's own.
OTHERS_NAMES = frozenset("comment comments comment-list related related-posts sidebar widget".split())
OTHERS = set("aside dialog footer".split())
NAMES = re.compile(r"(?<![^\s\"'])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: What ends an open element without its end tag: the starts that do, and the
#: elements beyond which they do not reach.
_CELLS = "td th caption button table"
_ENDED_BY = {
    "p": ("address article aside blockquote center details dd dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
          "header hr li main menu nav ol p pre section summary table td th tr ul", _CELLS),
    "li": ("li", f"ul ol menu dir {_CELLS}"), "dt": ("dt dd", f"dl {_CELLS}"), "dd": ("dt dd", f"dl {_CELLS}"),
    "td": ("td th tr tbody tfoot thead", "table"), "th": ("td th tr tbody tfoot thead", "table"),
    "tr": ("tr tbody tfoot thead", "table"), "thead": ("tbody tfoot", "table"), "tbody": ("tbody tfoot", "table"),
    "option": ("option optgroup", "select"), "optgroup": ("optgroup", "select"), "head": ("body", "html")}
ENDS: dict[str, dict[str, set[str]]] = {}
for _name, (_starts, _limits) in _ENDED_BY.items():
    for _start in _starts.split():
        ENDS.setdefault(_start, {})[_name] = set(_limits.split())
TABLE_PARTS = set("table thead tbody tfoot tr td th caption".split())

#: A large host is searched in blocks of about so much text, and of about so
#: many texts at least: in a block of one or two texts any run could be meant.
BLOCK_BYTES, BLOCK_TEXTS = 1 << 20, 16


def text_blocks(page: str) -> list[str]:
    """The text of each block of a page, in order, without the parts that the
    markup sets aside; white space is one space, references are decoded."""
    blocks, line, at = [], [], 0
    # Open elements, each with what was set aside and the articles around it.
    opened: list[tuple[str, str, int]] = []
    aside, article = "", 0
    # How many elements of each name are open: most end tags without a start are told by it.
    n_open: Counter[str] = Counter()
    # A tag that the end of the page cuts off ends there.
    end, page = len(page), page + ">"

    def end_block() -> None:
        text = " ".join(html.unescape("".join(line)).split())
        if text:
            blocks.append(text)
        line.clear()

    def close(name: str, limits: set[str]) -> None:
        """End the innermost element of this name, and all inside it."""
        nonlocal aside, article
        if not n_open[name]:
            return
        for k in range(len(opened) - 1, -1, -1):
            if opened[k][0] == name:
                _, aside, article = opened[k]
                n_open.subtract(element for element, _, _ in opened[k:])
                del opened[k:]
                return
            if opened[k][0] in limits:
                return

    for found in MARKUP.finditer(page):
        if not aside and found.start() > at:
            line.append(page[at:found.start()])
        at = found.end()
        name = (found[3] or "").lower()
        if not name:
            continue
        if name not in INLINE and not aside:
            end_block()
        if found[2]:
            close(name, set() if name in TABLE_PARTS else {"td", "th", "caption"})
            continue
        for ended, limits in ENDS.get(name, {}).items():
            close(ended, limits)
        if name == "br" and not aside:
            line.append(" ")
        if name in VOID or name == "svg" and found[4].endswith("/"):
            continue
        opened.append((name, aside, article))
        n_open[name] += 1
        words = {word for parts in NAMES.findall(found[4]) for part in parts for word in part.lower().split()} if "=" in found[4] else set()
        if name in ("article", "main"):
            article += 1
            if aside != "others":
                aside = "others" if name == "article" and words & OTHERS_NAMES else ""
        elif aside != "others":
            if name in OTHERS or name not in ("html", "body") and words & OTHERS_NAMES:
                aside = "others"
            elif name in ASIDE or name == "header" and not article or name not in ("html", "body") and words & ASIDE_NAMES:
                aside = "part"
        if aside and not opened[-1][1]:
            end_block()
    if not aside:
        line.append(page[at:end])
    end_block()
    return blocks


def _tokens(host: str | None, text: str) -> np.ndarray:
    """Two bytes for each word of a text.  The host is part of them, so runs of
    different hosts do not meet."""
    seed = zlib.crc32((host or "").encode())
    words = text.replace("\n", " ").encode().split(b" ")
    return np.fromiter((zlib.crc32(word, seed) & 0xFFFF for word in words), np.uint16, len(words))


def _run_keys(tokens: np.ndarray, n_words: int) -> np.ndarray:
    """For each word, a hash of the ``n_words`` words from it on, the same in
    every task.  Runs that go on into the next text are no runs."""
    keys, factor = np.zeros(len(tokens), np.uint64), 1
    each = tokens.astype(np.uint64) + np.uint64(1)
    for k in range(min(n_words, len(each))):
        factor = factor * 0x9E3779B97F4A7C15 % 2 ** 64
        keys[:len(each) - k] += each[k:] * np.uint64(factor)
    return keys.view(np.int64)


def _as_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        tokens = [_tokens(h, t).tobytes() for h, t in zip(part.column(0).to_pylist(), part.column(1).to_pylist())]
        yield pa.RecordBatch.from_arrays([part.column(0), pa.array(tokens, pa.binary()), part.column(2), part.column(3)],
                                         names=["host", "tokens", "n_texts", "block"])


def _find_runs(n_words: int, page_share: float, least_pages: int):
    """The runs that ``page_share`` of a host's texts in a block hold.  A run
    on that share of all its texts is one of them in some block at least."""
    def find(block: pa.Table) -> pa.Table:
        hosts = block.column("host").to_pylist()
        each = [np.frombuffer(tokens, np.uint16) for tokens in block.column("tokens").to_pylist()]
        n_texts = block.column("n_texts").to_numpy()
        sizes = np.array([len(tokens) for tokens in each])
        tokens = np.concatenate(each)
        data = tokens.astype(">u2").view(np.uint8)
        page = np.repeat(np.arange(len(each)), sizes)
        left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(tokens))
        found = np.zeros(0, np.int64)
        if len(tokens) >= n_words:
            order = sort_suffixes(data, 2 * n_words)
            order = order[order % 2 == 0]
            order = order[left[order // 2] >= n_words]
            run = np.cumsum(~equal_neighbours(data, order, 2 * n_words)) - 1
            order //= 2
            pairs = np.unique(run * len(each) + page[order]) // len(each)
            n_pages = np.bincount(pairs, minlength=len(run))[run] if len(run) else run
            per_host = Counter(hosts)
            here = np.array([per_host[host] for host in hosts])
            needed = np.maximum(np.where(here == n_texts, least_pages, 1), page_share * here)
            found = order[n_pages >= needed[page[order]]]
        keys, first = np.unique(_run_keys(tokens, n_words)[found], return_index=True)
        at = page[found[first]]
        return pa.table({"host": pa.array([hosts[i] for i in at], pa.string()), "run": pa.array(keys, pa.int64()),
                         "n_texts": pa.array(n_texts[at], pa.int64())})
    return find


def _list_runs(n_words: int):
    """(key, run, at, first) for every run of each text; ``first`` is whether
    the text has not held it before."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            hosts = part.column(2).to_pylist()
            for row, text in enumerate(part.column(1).to_pylist()):
                tokens = _tokens(hosts[row], text)
                runs = _run_keys(tokens, n_words)[:max(0, len(tokens) - n_words + 1)]
                first = np.zeros(len(runs), bool)
                first[np.unique(runs, return_index=True)[1]] = True
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(np.full(len(runs), row))), pa.array(runs),
                     pa.array(np.arange(len(runs))), pa.array(first)], names=["key", "run", "at", "first"])
    return read


def _without_runs(text: str, starts: list[int], n_words: int) -> str:
    """The lines of a text that do not mostly consist of the given runs."""
    covered = np.zeros(text.count(" ") + text.count("\n") + 2, np.int64)
    np.add.at(covered, np.array(starts), 1)
    np.add.at(covered, np.array(starts) + n_words, -1)
    keep, kept, at = np.cumsum(covered)[:-1] == 0, [], 0
    for line in text.split("\n"):
        size = line.count(" ") + 1
        if 2 * keep[at:at + size].sum() >= size:
            kept.append(line)
        at += size
    return "\n".join(kept)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                      n_words: int = 12, page_share: float = 0.5, least_pages: int = 3) -> DataFrame:
    """Extract the main text of every page; one row per row of ``pages``.

    A run of at least ``n_words`` words is template text if it stands on
    ``page_share`` of the host's pages and on ``least_pages`` at least; pages
    with the same text count once.  Blocks of a host's pages only show which
    runs can be meant; those are then counted over all its pages.

    Returns the id, the URL, ``text`` (blocks joined by line breaks; empty if
    there is none) and ``n_chars``, its code points.  A null page counts as
    empty; pages without a host are one host.  Other columns are not read.
    """
    folder = scratch_path(pages.sparkSession, "main-text")
    source = pages.select(F.col(id_col).alias("id"), F.coalesce(html_col, F.lit("")).alias("html"),
                          F.col(url_col).alias("url"), url_host(F.col(url_col)).alias("host"))
    id_type = source.schema["id"].dataType.simpleString()

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found = ["\n".join(text_blocks(page)) for page in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), part.column(3), pa.array(found, pa.string())],
                                             names=["id", "url", "host", "text"])

    texts = stored(source.mapInArrow(parse, f"id {id_type}, url string, host string, text string")
                   .withColumns({"key": F.xxhash64("host", "text"), "row": F.monotonically_increasing_id()}), f"{folder}/texts", "zstd")
    # One page for each text of a host, where there are enough of them.
    distinct = stored(texts.groupBy("host", "key").agg(F.min("row").alias("row"), F.max(F.length("text")).alias("size")),
                      f"{folder}/distinct")
    hosts = stored(distinct.groupBy("host").agg(F.count("*").alias("n_texts"), F.sum("size").alias("host_size"))
                   .filter(F.col("n_texts") >= least_pages), f"{folder}/hosts")
    total = hosts.agg(F.sum("host_size")).first()[0] or 0
    parts = F.greatest(F.lit(1), F.least(F.ceil(F.col("host_size") / BLOCK_BYTES), F.floor(F.col("n_texts") / BLOCK_TEXTS)))
    block = F.pmod(F.xxhash64("host", F.pmod("key", parts)), F.lit(total // BLOCK_BYTES + 1))
    chosen = stored(distinct.join(broadcast_if_small(hosts, 500_000), "host").select("row", "n_texts", block.alias("block")),
                    f"{folder}/chosen")
    compared = texts.select("row", "key", "host", "text").join(broadcast_if_small(chosen), "row")
    # Their tokens go to the blocks, not the texts.
    possible = stored(compared.select("host", "text", "n_texts", "block")
                      .mapInArrow(_as_tokens, "host string, tokens binary, n_texts long, block long").groupBy("block")
                      .applyInArrow(_find_runs(n_words, page_share, least_pages), "host string, run long, n_texts long")
                      .distinct(), f"{folder}/possible")
    runs = (compared.join(broadcast_if_small(stored(possible.select("host").distinct(), f"{folder}/open"), 500_000), "host", "left_semi")
            .select("key", "text", "host").mapInArrow(_list_runs(n_words), "key long, run long, at long, first boolean"))
    held = stored(runs.join(broadcast_if_small(possible.select("run", "n_texts")), "run"), f"{folder}/held")
    templates = stored(held.groupBy("run", "n_texts").agg(F.count_if("first").alias("n"))
                       .filter(F.col("n") >= F.greatest(F.lit(least_pages), page_share * F.col("n_texts"))).select("run"),
                       f"{folder}/templates")
    covered = stored(held.join(broadcast_if_small(templates), "run").groupBy("key").agg(F.collect_list("at").alias("starts")),
                     f"{folder}/covered")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            kept = [text if starts is None else _without_runs(text, starts, n_words)
                    for text, starts in zip(part.column(1).to_pylist(), part.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), pa.array(kept, pa.string())], names=["id", "url", "text"])

    return (texts.join(covered, "key", "left").select("id", "text", "url", "starts")
            .mapInArrow(remove, f"id {id_type}, url string, text string")
            .select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text",
                    F.char_length("text").cast("long").alias("n_chars")))
