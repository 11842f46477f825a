"""Main text of web pages by a consensus of each host's pages.

Every page votes for the container that holds all of its article's text, named by its path
of tags and classes without numbers. The path with most votes per host is then used to
extract all of the host's pages, so that one odd page doesn't decide for itself.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimfold.llm.stored import stored

# Comments; elements without readable text, up to their end; tags; text.
TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<![^>]*>|<(?P<skip>script|style|template|noscript|svg|iframe|select|textarea|button|object|head)\b.*?(?:</(?P=skip)\s*>|(?=<body\b)|\Z)"""
    r"""|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*+)>|(?P<text>[^<]+|<)""", re.I | re.S)
CONTAINERS = frozenset("html body main article section div table tbody tr td ul ol dl details figure center nav header footer aside form menu dialog".split())
INLINE = frozenset("a abbr b bdi bdo big cite code del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
# Containers that never hold an article's own text, by tag and by word of class or id.
ASIDES = frozenset("nav header footer aside form menu dialog".split())
_WORDS = (r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|login|masthead|menu|modal|nav\w*|newsletter|notices?|popup|promo\w*"
          r"|related|replies|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])")
ASIDE_WORDS = re.compile(rf"(?:^|[\s_-]){_WORDS}", re.I)
# Inside an article a name must begin with such a word or name a part of the article: "share-bar" and "post-footer", but not "market-share".
PART_WORDS = re.compile(rf"(?:^|\s)(?:(?:article|blog|content|entry|page|post|reader|site|story|user)[_-]+)*{_WORDS}", re.I)
# These hold an article's data and pictures there, whatever they are called.
FIGURES = frozenset("table tbody tr td dl figure".split())
# Parts of names that tell how a page is laid out: these never name an aside ...
LAYOUT = re.compile(r"(?:^|(?<=[\s_-]))(?:has|no|with|without)[_-]+\S*", re.I)
# ... and these name either an aside or the wrapper of a page that has one.
_REGION, _PLACE = r"(?:sidebars?|header|footer|nav\w*|menu|toolbar|banner)", r"(?:left|right|both|double|sticky|fixed|static|floating|transparent|open|opened|closed|collapsed|expanded|hidden|visible|active)"
EITHER = re.compile(rf"(?:^|(?<=[\s_-]))(?:{_PLACE}[_-]+{_REGION}|{_REGION}[_-]+{_PLACE})(?=$|[\s_-])", re.I)
# Containers of the page itself, whose names describe the page; so do those of an article outside any other.
PAGE = frozenset("html body main".split())
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# A container stands for the page when it holds this share of the running text.
MOST = 0.7
# Text of so many characters outside links is running text; menus and labels are shorter or links.
RUNNING = 25


class Block(NamedTuple):
    """A text with the path of its containers and its characters outside links; those of a main heading count as running text."""

    path: tuple[str, ...]
    text: str
    said: int


def _named_aside(names: str, in_article: bool) -> bool | None:
    """Whether classes, id and role name an aside; None if they may also name a page's wrapper."""
    names = LAYOUT.sub(" ", names)
    if in_article and not PART_WORDS.search(names):
        return False
    if not ASIDE_WORDS.search(names):
        return False
    return True if ASIDE_WORDS.search(EITHER.sub(" ", names)) else None


def _blocks(page: str) -> list[Block]:
    """Text blocks outside asides in page order."""
    # Tag, label, whether it is or lies in an aside, and the containers from it upwards that may be one.
    stack: list[tuple[str, str, bool, tuple[int, ...]]] = []
    blocks: list[Block] = []
    doubts: list[tuple[int, ...]] = []
    n_doubtful = 0
    pieces: list[str] = []
    linked, in_link, heading = 0, False, False

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        if text and not (stack and stack[-1][2]):
            said = max(0, len(text) - linked)
            blocks.append(Block(tuple(s[1] for s in stack), text, max(said, RUNNING) if heading else said))
            doubts.append(stack[-1][3] if stack else ())
        pieces.clear()
        linked = 0

    for token in TOKEN.finditer(page):
        if token["text"]:
            pieces.append(token["text"])
            if in_link:
                linked += len(token["text"])
        elif token["tag"]:
            tag = token["tag"].lower()
            if tag == "br":
                pieces.append(" ")
            elif tag == "a":
                in_link = not token["close"] and "href" in token["attributes"].lower()
            elif tag not in INLINE:
                flush()
                heading = tag == "h1" and not token["close"]
                if tag in CONTAINERS and not token["close"]:
                    names = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in NAMES.finditer(token["attributes"])} if token["attributes"] else {}
                    in_article = any(s[0] == "article" for s in stack)
                    own = tag in FIGURES if in_article else tag in PAGE or tag == "article"
                    aside = tag in ASIDES or bool(names) and not own and _named_aside(" ".join(names.values()), in_article)
                    doubtful = stack[-1][3] if stack else ()
                    if aside is None:
                        doubtful, n_doubtful = (*doubtful, n_doubtful), n_doubtful + 1
                    label = ".".join([tag, *sorted(re.sub(r"\d+", "#", names.get("class", "")).split())])
                    stack.append((tag, label, bool(aside) or bool(stack) and stack[-1][2], doubtful))
                elif token["close"] and any(s[0] == tag for s in stack):
                    while stack.pop()[0] != tag:
                        pass
    flush()
    if n_doubtful:
        # The wrapper holds most of the text, an aside doesn't.
        held = Counter()
        for block, inside in zip(blocks, doubts, strict=True):
            held.update(dict.fromkeys(inside, len(block.text)))
        least = MOST * sum(len(block.text) for block in blocks)
        blocks = [block for block, inside in zip(blocks, doubts, strict=True) if all(held[i] >= least for i in inside)]
    return blocks


def _best_path(blocks: list[Block]) -> str | None:
    """The container that holds all of the article: the deepest article or main element with
    most of the text, else the deepest container with most of it and all running text beside it."""
    held: Counter = Counter()
    for path, text, _ in blocks:
        for depth in range(len(path) + 1):
            held[path[:depth]] += len(text)
    least = MOST * held[()]
    fitting = [p for p, n in held.items() if n >= least and p]
    named = [p for p in fitting if p[-1].split(".")[0] in ("article", "main")]
    if named or not fitting:
        return "/".join(max(named, key=len)) if named else None
    best = core = max(fitting, key=len)
    for path, _, said in blocks:
        # Short text directly around the core, as a subtitle or a date, belongs to it, but not if it stands in the body.
        around = said and path == core[:len(path)] and path and path[-1].split(".")[0] not in ("html", "body")
        if said >= RUNNING or around:
            best = best[:next((i for i, (a, b) in enumerate(zip(best, path)) if a != b), min(len(best), len(path)))]
    return "/".join(best) or None


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = Counter((host, _best_path(_blocks(page))) for host, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True))
        rows = [(host, path, n) for (host, path), n in counts.items() if path]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.string(), pa.string(), pa.int64()))], names=["host", "path", "votes"])


def _extracted(pages: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Text of each page inside the host's container, else its own best one, else anywhere."""
    for page_batch, path_batch in pages:
        texts = []
        for page, agreed in zip(page_batch.to_pylist(), path_batch.to_pylist(), strict=True):
            blocks = _blocks(page or "")
            inside = [text for own, text, _ in blocks if agreed and f"{'/'.join(own)}/".startswith(f"{agreed}/")]
            if not inside and (best := _best_path(blocks)):
                inside = [text for own, text, _ in blocks if f"{'/'.join(own)}/".startswith(f"{best}/")]
            texts.append("\n\n".join(inside or [text for _, text, _ in blocks]))
        yield pa.array(texts, pa.string())


def main_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page: (id_col, url_col, text), one row per input row.

    Blocks of text have their character references decoded and white space joined, and are
    separated by an empty line. A page without its host's usual container is read by its own
    best one. A null or empty page has an empty text; pages without a url vote together.
    Other columns are ignored.
    """
    host = F.coalesce(F.lower(F.regexp_extract(url_col, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))
    votes = pages.filter(F.length(html_col) > 0).select(host.alias("host"), F.col(html_col).alias("page")).mapInArrow(_votes, "host string, path string, votes long")
    order = Window.partitionBy("host").orderBy(F.desc("votes"), "path")
    agreed = stored(votes.groupBy("host", "path").agg(F.sum("votes").alias("votes")).withColumn("rank", F.row_number().over(order))
                    .filter("rank = 1").select("host", F.col("path").alias("agreed")), "host_paths")
    rows = pages.select(F.col(id_col), F.col(url_col), F.col(html_col).alias("page"), host.alias("host")).join(agreed, "host", "left")
    return rows.select(id_col, url_col, F.arrow_udf(_extracted, "string")("page", "agreed").alias("text"))
