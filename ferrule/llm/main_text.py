"""Main text of web pages, by container paths that the pages of a host agree on.

Each page votes for the deepest container with nearly all of its article.  A container is known by its path
of tags and classes without numbers.  Spark adds up the votes of all pages of a host, and
each page is then read again at the best path of its host that it has.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule.sources.tables import materialize, read_table

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.DOTALL)
NAMES = re.compile(r"""(?:^|\s)(class|id|role|hidden|aria-hidden)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.IGNORECASE)
RAW = {"script", "style", "template", "noscript", "textarea", "title", "iframe", "svg", "annotation", "annotation-xml", "select", "object"}
VOID = {"br", "hr", "img", "input", "meta", "link", "wbr", "source", "col", "area", "base", "embed", "param", "track"}
OUTSIDE = {"nav", "header", "footer", "aside", "button", "dialog", "menu", "head"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q",
          "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
          "math", "menclose", "mfenced", "mfrac", "mi", "mn", "mo", "mover", "mpadded", "mroot", "mrow", "ms", "mspace", "msqrt", "mstyle", "msub", "msubsup",
          "msup", "mtable", "mtd", "mtext", "mtr", "munder", "munderover", "semantics"}
NEARLY_ALL = 0.9
CLOSED_BY_BLOCK = {"p"}
CONTAINERS = {"article", "main", "section", "div", "td", "body", "html"}
BOILERPLATE = re.compile(
    r"(?:(?:site|page|main|top|bottom|left|right|global|primary|secondary|social|cookie)[_-])?(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|header|masthead|menu|modal|nav\w*|newsletter|notice|"
    r"pager|pagination|popup|promo\w*|related|recommended|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)"
    r"(?:[_-](?:area|bar|block|box|buttons?|container|inner|links?|list|section|slot|unit|wrap|wrapper))?(?:[_-]?\d[\dx]*)?", re.IGNORECASE)

#: Names of link lists and tools.  Inside an article such an element stays if it holds prose.
TOOLS = re.compile(r"(?:main|top|social|page)?[_-]?(?:banner|header|pager|shar(?:e|ing)|social|toolbar|widget)(?:[_-]\w+)*", re.IGNORECASE)
PROSE = 100


def _is_prose(text: str, linked: int) -> bool:
    return len(text) >= PROSE and 3 * linked < len(text)


def _attributes(rest: str) -> dict[str, str]:
    return {m[1].lower(): unescape(m[2] or m[3] or m[4] or "") for m in NAMES.finditer(rest)}


def blocks(html: str) -> list[tuple[tuple[str, ...], str, int]]:
    """``(container path, text, characters in links)`` for each block of visible text.

    Tolerates missing and stray end tags.  Menus, headers and footers of the page, forms,
    notices, adverts and comments are left out; a heading inside an article stays.  A form
    or an element named like an advert stays if it holds an article or main element, or,
    on a page without these, most of the text.  One named like a toolbar stays inside an
    article if it holds prose.
    """
    articles: list[frozenset[int]] = []
    tools: set[int] = set()
    found = list(_marked_blocks(html, articles, tools))
    kept = set().union(*articles)
    kept |= {element for _, text, linked, doubtful in found if _is_prose(text, linked) for element in doubtful & tools}
    if not articles:
        sizes: dict[int, int] = {}
        for _, text, _, doubtful in found:
            for element in doubtful:
                sizes[element] = sizes.get(element, 0) + len(text)
        kept = {element for element, size in sizes.items() if 2 * size > sum(len(text) for _, text, _, _ in found)}
    return [(path, text, linked) for path, text, linked, doubtful in found if doubtful <= kept]


def _marked_blocks(html: str, articles: list[frozenset[int]],
                   tools: set[int]) -> Iterator[tuple[tuple[str, ...], str, int, frozenset[int]]]:
    """Blocks with the doubtful elements around them.

    ``articles`` gets those around each article, ``tools`` those inside one that are named like toolbars.
    """
    opened: list[tuple[str, str, bool, frozenset[int]]] = []
    parts: list[str] = []
    linked = at = 0

    def finish() -> Iterator[tuple[tuple[str, ...], str, int, frozenset[int]]]:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            yield tuple(name for tag, name, *_ in opened if tag in CONTAINERS), text, linked, opened[-1][3] if opened else frozenset()
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text and not (opened and opened[-1][2]):
            parts.append(text)
            linked += len(text.strip()) if any(tag == "a" for tag, *_ in opened) else 0

    while found := TOKEN.search(html, at):
        add(html[at:found.start()])
        at, tag = found.end(), (found["tag"] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            yield from finish()
        elif tag in ("br", "img"):
            parts.append(" ")
        if found["end"]:
            if any(tag == held for held, *_ in opened):
                while opened.pop()[0] != tag:
                    pass
            continue
        if tag in RAW and not found["rest"].endswith("/"):
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag in VOID:
            continue
        if tag not in INLINE and opened and (opened[-1][0] in CLOSED_BY_BLOCK or any(held == "p" for held, *_ in opened[-4:])):
            while any(held == "p" for held, *_ in opened[-4:]):
                opened.pop()
        if tag == "li" and opened and opened[-1][0] == "li":
            opened.pop()
        names = _attributes(found["rest"])
        within = any(held in ("article", "main") for held, *_ in opened)
        hidden = "hidden" in names or names.get("aria-hidden") == "true"
        outside = (tag in OUTSIDE and not (tag == "header" and within) or hidden or bool(opened and opened[-1][2]))
        around = opened[-1][3] if opened else frozenset()
        if tag in ("article", "main"):
            if not outside and not within:  # comments inside an article may be articles too
                articles.append(around)
        elif tag == "form" or tag not in ("html", "body"):
            named = [name for key in ("class", "id", "role") for name in names.get(key, "").split() if BOILERPLATE.fullmatch(name)]
            if tag == "form" or named:
                around |= {at}
            if tag != "form" and within and all(TOOLS.fullmatch(name) for name in named):
                tools.add(at)
        kind = re.sub(r"\d+", "", ".".join([tag, *sorted(names.get("class", "").split())]))
        opened.append((tag, kind, outside, around))
    add(html[at:])
    yield from finish()


def _holds(container: str, path: tuple[str, ...]) -> bool:
    return not container or (">".join(path) + ">").startswith(container + ">")


def _best_container(held: list[tuple[tuple[str, ...], str, int]]) -> tuple[str, dict[str, int]]:
    """The container of the article's text, and how much of that text each container holds.

    That text is what article and main elements hold, or all of the page where this is
    less than half.  The search starts at the deepest container with nearly all of it and
    goes up, as far as parents add text without links, to take in headings, leads and
    closing words.  Nothing inside an article is chosen, nor a whole page for a few words.
    """
    plain = [(path, max(0, len(text) - 2 * linked)) for path, text, linked in held]
    inside = [(path, size) for path, size in plain if any(name.split(".")[0] in ("article", "main") for name in path)]
    if 2 * sum(size for _, size in inside) >= sum(size for _, size in plain):
        plain = inside
    sizes: dict[str, int] = {}
    for path, size in plain:
        for depth in range(1, len(path) + 1):
            name = ">".join(path[:depth])
            sizes[name] = sizes.get(name, 0) + size
            if path[depth - 1].split(".")[0] == "article":
                break
    total = sum(size for _, size in plain)
    full = [name for name, size in sizes.items() if total and size >= NEARLY_ALL * total]
    best = max(sorted(full), key=lambda name: name.count(">"), default="")
    while ">" in best:
        parent = best.rpartition(">")[0]
        added = [linked for path, _, linked in held if _holds(parent, path) and not _holds(best, path)]
        if parent.rpartition(">")[2].split(".")[0] in ("body", "html") or any(added):
            break
        best = parent
    return best, sizes


def text_at(html: str, paths: list[str]) -> str:
    """Blocks under the first of ``paths`` that suits the page, or under the page's own best container.

    A path suits if it holds most of the article and leaves out no prose of the page's own container.
    """
    held = blocks(html)
    own, sizes = _best_container(held)

    def suits(path: str) -> bool:
        return 2 * sizes.get(path, 0) > sizes.get(own, 0) and not own.startswith(path + ">") and not any(
            _is_prose(text, linked) for at, text, linked in held if _holds(own, at) and not _holds(path, at))
    best = next(filter(suits, paths), own)
    return "\n\n".join(text for path, text, _ in held if _holds(best, path))


def _vote(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pages in frames:
        rows = [(host, _best_container(blocks(html))[0], 1.0) for host, html in zip(pages["host"], pages["html"], strict=True)]
        yield pd.DataFrame([r for r in rows if r[1]], columns=["host", "path", "votes"]).groupby(["host", "path"], as_index=False)["votes"].sum()


def main_texts(pages: DataFrame, paths_by_host: int = 8) -> DataFrame:
    """Extract the main text of every row of ``pages`` (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``url``, ``text`` (blocks in page order, joined by an empty line;
    white space inside a block is one space) and ``n_chars`` (its code points).  A null or
    empty page has an empty text.  A host with several layouts keeps up to
    ``paths_by_host`` voted paths; a page uses its own best container where
    none of them holds most of its article.
    Pages without a host in their URL vote together.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    held = pages.select("page_id", "url", host.alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    votes = held.select("host", "html").mapInPandas(_vote, "host string, path string, votes double").groupBy("host", "path").agg(F.sum("votes").alias("votes"))
    ranked = F.reverse(F.sort_array(F.collect_list(F.struct("votes", "path"))))
    winners = materialize(votes.groupBy("host").agg(F.slice(ranked, 1, paths_by_host)["path"].alias("paths")), "host-paths")

    @F.pandas_udf("string")
    def extract(html: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series([text_at(page, [] if own is None else list(own)) for page, own in zip(html, paths, strict=True)], dtype=object)

    return (held.join(winners, "host", "left").select("page_id", "url", extract("html", "paths").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of all pages."""
    return main_texts(read_table(spark, base_dir, "pages"))
