"""Main text of web pages, by what the pages of a host have in common.

The pages of a host share a layout.  Each page casts one vote, dealt over the
generalised paths of tags and classes by the share of its text that stands in
them.  The path that wins by text outside links and page furniture, widened to
the containers around it that add mostly such text, says on every page of the
host which container is the article.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from eventmart.llm.components import store
from eventmart.operators.joins import broadcast_if_small

# Elements without content, elements that start a new block, and elements that never hold article text.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header hr html li main nav ol p pre section summary table tbody td tfoot th thead title tr ul".split()
)
FURNITURE = frozenset(
    "aside button canvas datalist dialog embed footer head iframe map math menu nav noscript object script select style"
    " svg template textarea title".split()
)
CONTAINERS = frozenset("article body center div form header main section table td".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements whose own header holds a headline, not a menu.
HEADED = frozenset("article main section".split())
# Elements whose end tag may be missing, and which following elements end them.
ENDED_BY = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}}
# Words in a class or id that mark menus, notices, adverts, comments and the like.
FURNITURE_NAMES = re.compile(
    r"(?:^|[^a-z])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|header|masthead|menu|modal|nav(?:bar|igation)?"
    r"|newsletter|notice|pagination|popup|promo(?:ted|tion)?|related|replies|respond|share|sharing|sidebar|signup|skip|social|sponsor(?:ed)?|subscribe|toolbar|widget)(?:$|[^a-z])"
)
# Ends the path of a form, a page header or a container with such a name.
MARK = " !"
# Parts that a page's vote is dealt in, and the most hosts whose paths are sent to every task.
VOTE, BROADCAST_HOSTS = 1_000_000, 100_000
SPACE = re.compile(r"\s+")


class Page(HTMLParser):
    """Text blocks of a page, each with the containers it lies in.

    Elements that were never closed end with the element around them.  Words
    of a sentence stay whatever their element is called; a block that holds
    nothing but inline elements named like furniture goes.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, bool, bool]] = []  # tag, container, inside furniture, inside an inline element named like it
        self.paths: list[str] = [""]
        self.parents = [0]
        self.blocks: list[tuple[int, str, int]] = []  # container, text, characters in links
        self.parts: list[str] = []
        self.linked = 0
        self.has_text = False
        self.feed(html)
        self.close()
        self.end_block()

    def current(self) -> tuple[str, int, bool, bool]:
        return self.open[-1] if self.open else ("", 0, False, False)

    def end_block(self) -> None:
        text = SPACE.sub(" ", "".join(self.parts)).strip()
        if text and self.has_text:
            self.blocks.append((self.current()[1], text, self.linked))
        self.parts, self.linked, self.has_text = [], 0, False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_block()
            for at in range(len(self.open) - 1, -1, -1):
                name = self.open[at][0]
                if tag in ENDED_BY.get(name, ()):
                    del self.open[at:]
                    break
                if name in CONTAINERS or name in ("ul", "ol", "dl"):
                    break
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        _, container, hidden, named = self.current()
        values = {name: value or "" for name, value in attrs}
        names = f"{values.get('class', '')} {values.get('id', '')}".lower()
        headline = (tag == "header" or "header" in names) and any(name in HEADED for name, *_ in self.open)
        marked = tag not in ("html", "body") and bool(FURNITURE_NAMES.search(names.replace("header", "") if headline else names))
        hidden = hidden or tag in FURNITURE or "hidden" in values or marked and tag in BLOCKS - CONTAINERS - HEADINGS
        named = named or marked and tag not in BLOCKS
        # Containers may be named after what they surround, and forms may hold the page, so the host's pages decide about them.
        marked = marked or tag == "form" or tag == "header" and not headline
        if tag in CONTAINERS:
            # Numbers in class names differ from page to page.
            classes = ".".join(sorted(re.sub(r"\d+", "0", values.get("class", "").lower().replace("/", ".")).split()))
            self.paths.append(f"{self.paths[container]}/{tag}{'.' if classes else ''}{classes}{MARK if marked else ''}")
            self.parents.append(container)
            container = len(self.paths) - 1
        self.open.append((tag, container, hidden, named))

    def handle_endtag(self, tag: str) -> None:
        at = next((at for at in range(len(self.open) - 1, -1, -1) if self.open[at][0] == tag), None)
        if tag in BLOCKS:
            self.end_block()
        if at is not None:
            del self.open[at:]

    def handle_data(self, data: str) -> None:
        _, _, hidden, named = self.current()
        if not hidden:
            self.parts.append(data)
            self.has_text |= not named and not data.isspace()
            if any(tag == "a" for tag, *_ in self.open):
                self.linked += len(data)

    def sums(self) -> dict[str, tuple[float, float, float]]:
        """By path of the innermost container: score, text outside links, and text in links."""
        found: dict[str, tuple[float, float, float]] = {}
        for container, text, linked in self.blocks:
            linked = min(linked, len(text))
            score, plain, links = found.get(self.paths[container], (0.0, 0.0, 0.0))
            found[self.paths[container]] = (score + max(len(text) - 2 * linked, 0), plain + len(text) - linked, links + linked)
        return found

    def text(self, path: str | None, shown: Collection[str]) -> str:
        """Blocks in containers of the path, without marked ones that are not ``shown``; by the page's own layout if it lacks the path."""
        if path not in self.paths:
            path, shown = choose(self.sums())
        inside, hidden = [path == own for own in self.paths], [own.endswith(MARK) and own not in shown for own in self.paths]
        for at in range(1, len(inside)):
            inside[at] |= inside[self.parents[at]]
            hidden[at] |= hidden[self.parents[at]]
        return "\n".join(text for container, text, _ in self.blocks if inside[container] and not hidden[container])


def around(path: str) -> Iterator[str]:
    """A path and those of the containers around it, innermost first."""
    while path:
        yield path
        path = path[: path.rindex("/")]
    yield ""


def choose(sums: dict[str, tuple[float, float, float]]) -> tuple[str, list[str]]:
    """The article's path, and the marked paths that are no furniture: those with most of the text outside links."""
    held: dict[str, float] = {}
    for path, (_, plain, _) in sums.items():
        for outer in around(path):
            if outer.endswith(MARK):
                held[outer] = held.get(outer, 0.0) + plain
    total = sum(plain for _, plain, _ in sums.values())
    shown = sorted(path for path, plain in held.items() if plain > total / 2)
    hidden = held.keys() - set(shown)
    scores: dict[str, float] = {}
    inside: dict[str, tuple[float, float]] = {}
    for path, (score, plain, links) in sums.items():
        if hidden and not hidden.isdisjoint(around(path)):
            continue
        for outer in around(path):
            scores[outer] = scores.get(outer, 0.0) + score
            before = inside.get(outer, (0.0, 0.0))
            inside[outer] = (before[0] + plain, before[1] + links)
            score /= 2
    best = max(sorted(scores), key=scores.get, default="")
    last = best
    for outer in around(best):
        plain, links = (x - y for x, y in zip(inside.get(outer, (0.0, 0.0)), inside.get(last, (0.0, 0.0)), strict=True))
        if links > plain:
            break
        if plain > 0:
            last = outer
    return last, shown


def cast_votes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(host, path, score, plain, links): the votes of a batch of pages, added up by host and path."""
    for batch in batches:
        found: dict[tuple[str, str], list[int]] = {}
        for host, html in zip(batch["host"], batch["html"], strict=True):
            sums = Page(html or "").sums()
            scores = sum(score for score, *_ in sums.values()) or 1
            length = sum(plain + links for _, plain, links in sums.values())
            for path, own in sums.items():
                votes = found.setdefault((host, path), [0, 0, 0])
                for at, (value, total) in enumerate(zip(own, (scores, length, length), strict=True)):
                    votes[at] += round(VOTE * value / total)
        yield pd.DataFrame([(*key, *own) for key, own in found.items()], columns=["host", "path", "score", "plain", "links"])


def choose_for_host(rows: pd.DataFrame) -> pd.DataFrame:
    path, shown = choose({row.path: (row.score, row.plain, row.links) for row in rows.itertuples()})
    return pd.DataFrame({"host": [rows["host"].iloc[0]], "path": [path], "shown": [shown]})


@F.pandas_udf(StringType())
def text_at(html: pd.Series, path: pd.Series, shown: pd.Series) -> pd.Series:
    return pd.Series([Page(page or "").text(*where) for page, *where in zip(html, path, shown, strict=True)], dtype=object)


def host_of(url: Column) -> Column:
    """Host name in lower case; empty for anything that is not a web address."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every row of ``pages`` (page_id, url, html).

    The text holds the article's blocks in page order, one per line, with
    character references decoded and white space inside a block reduced to
    single spaces.  Pages without html or article text have an empty text.
    Pages without a usable address count as one host; rows that repeat stay.
    """
    rows = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"))
    votes = rows.select("host", "html").mapInPandas(cast_votes, "host string, path string, score bigint, plain bigint, links bigint")
    votes = votes.groupBy("host", "path").agg(*(F.sum(name).alias(name) for name in ("score", "plain", "links")))
    chosen = store(votes.groupBy("host").applyInPandas(choose_for_host, "host string, path string, shown array<string>"), "article-paths")
    # The pages themselves are not shuffled unless there are too many hosts to send to every task.
    return rows.join(broadcast_if_small(chosen, BROADCAST_HOSTS), "host", "left").select("page_id", "url", text_at("html", "path", "shown").alias("text"))
