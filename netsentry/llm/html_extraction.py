"""Extracts the main text of web pages in two passes over their blocks.

Markup that names its role (menus, footers, forms, adverts, comments) is left
out.  Of the other blocks, link density, length and stop-word density decide
the clear cases; short blocks without a clear sign then take the label of the
nearest decided block.  Each page is read on its own, so nothing is shuffled.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

# The most frequent function words of English, French, German and Spanish.
STOP_WORDS = frozenset("""
a and are as at be by for from has in is it of on or that the this to was were with
au avec dans de des du elle en est et la le les ne pas pour que qui sur un une
auf das dem den der die ein eine ist mit nicht sich sie und von zu
con del el las lo los no para por se su y
""".split())
LEFT_OUT_TAGS = frozenset("aside button footer form head header iframe nav noscript script select style svg template "
                          "textarea title".split())
LEFT_OUT_NAMES = frozenset("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies "
                           "footer header menu nav navbar navigation newsletter notice popup promo related share "
                           "sidebar social sponsored subscribe widget".split())
INLINE_TAGS = frozenset("a abbr b bdi bdo cite code data del dfn em font i img ins kbd label mark q s samp small span "
                        "strong sub sup time tt u var wbr".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CLOSES_P = frozenset("address article aside blockquote center dd details div dl dt fieldset figcaption figure footer form h1 "
                     "h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary table ul".split())
KEEPS_P = frozenset("button caption object table td template th".split())  # a p outside these stays open inside them
HEADLINES = frozenset("h1 h2 h3 h4 h5 h6".split())
ENDS_ITSELF = frozenset("dd dt li option td th tr".split())  # the next one ends it if it has no end tag
LONG_BLOCK, MANY_LINKS, MANY_STOP_WORDS = 80, 0.5, 0.15
SCHEMA = "page_id long, url string, text string, n_chars long"


class Blocks(HTMLParser):
    """Collects (text, characters in links, places) for every block outside left-out markup.

    Places are the numbers of the articles around a block and of the forms and
    named elements that hide it unless they hold the page's main text.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[str, int, list[int]]] = []
        self.open: list[tuple[str, bool, int | None]] = []
        self.names: Counter[str] = Counter()
        self.places: list[int] = []
        self.kinds: list[str] = []
        self.parts: list[str] = []
        self.hidden = self.links = self.linked = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.found.append((text, self.linked, list(self.places)))
        self.parts, self.linked = [], 0

    def push(self, tag: str, hide: bool, place: int | None) -> None:
        self.open.append((tag, hide, place))
        self.names[tag] += 1
        self.hidden += hide
        if place is not None:
            self.places.append(place)

    def pop(self) -> str:
        tag, hide, place = self.open.pop()
        self.names[tag] -= 1
        self.hidden -= hide
        if place is not None:
            self.places.pop()
        return tag

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Reads ``<![`` as browsers do, as a comment up to the next ``>``."""
        return self.parse_bogus_comment(i)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self.links = any(name == "href" for name, _ in attrs)
        if tag not in INLINE_TAGS:
            self.end_block()
        if tag in CLOSES_P:
            self.close_paragraph()
        if tag in ENDS_ITSELF and self.open and self.open[-1][0] == tag:
            self.pop()
        if tag in VOID_TAGS or tag == "p" and not attrs:
            return
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
        page = tag in ("html", "body", "article", "main") or tag in HEADLINES
        named = not page and not LEFT_OUT_NAMES.isdisjoint(re.split(r"[\s_-]+", names))
        wrapper = tag == "form" or named and tag not in LEFT_OUT_TAGS and tag not in INLINE_TAGS
        headline = tag == "header" and self.names["article"] > 0  # an article's own header has its headline
        hide = not wrapper and (tag in LEFT_OUT_TAGS and not headline or named)
        if hide or tag not in INLINE_TAGS:
            place = None
            if wrapper or tag in ("article", "main"):
                place = len(self.kinds)
                self.kinds.append("wrapper" if wrapper else tag)
            self.push(tag, hide, place)

    def close_paragraph(self) -> None:
        if not self.names["p"]:
            return
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == "p":
                while len(self.open) > i:
                    self.pop()
            elif self.open[i][0] not in KEEPS_P:
                continue
            return

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = 0
        if tag not in INLINE_TAGS:
            self.end_block()
            self.links = 0  # a link without an end tag ends with its block
        if self.names[tag]:
            while self.pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)
            self.linked += self.links * len(data.strip())


def shown_blocks(parser: Blocks) -> list[tuple[str, int, bool]]:
    """(text, characters in links, whether in the article) of the blocks that no wrapper hides.

    A wrapper that holds the longest article or most of its text hides nothing.

    Without an article, the main element or else the whole page stands for it.
    """
    sizes = [0] * len(parser.kinds)
    for text, _, places in parser.found:
        for place in places:
            sizes[place] += len(text)
    longest = [max((i for i, k in enumerate(parser.kinds) if k == kind), key=sizes.__getitem__)
               for kind in ("article", "main") if kind in parser.kinds]
    around = {p for _, _, places in parser.found if not set(places).isdisjoint(longest)
              for p in places[:max(i for i, place in enumerate(places) if place in longest)]}
    inside = [places[places.index(longest[0]):] if longest else places for _, _, places in parser.found
              if not longest or longest[0] in places]
    whole = sizes[longest[0]] if longest else sum(len(text) for text, _, _ in parser.found)
    around |= {p for places in inside for p in places if sizes[p] > whole / 2}
    article = {i for i in longest if parser.kinds[i] == "article"}
    return [(text, linked, not article.isdisjoint(places)) for text, linked, places in parser.found
            if all(parser.kinds[p] != "wrapper" or p in around for p in places)]


def main_text(html: str | None) -> str:
    """The article of a page as one line; a null or empty page has none."""
    parser = Blocks()
    parser.feed(html if isinstance(html, str) else "")
    parser.close()
    parser.end_block()
    found = shown_blocks(parser)
    labels: list[bool | None] = []
    for text, linked, inside in found:
        if inside:
            labels.append(True)
            continue
        words = re.findall(r"[^\W\d_]+", text.lower())
        stops = sum(w in STOP_WORDS for w in words) / max(len(words), 1)
        if linked > MANY_LINKS * len(text):
            labels.append(False)
        else:
            labels.append(True if len(text) >= LONG_BLOCK or stops >= MANY_STOP_WORDS else None)
    # The distance to the nearest decided block on each side, in one sweep each way; ties and pages without one keep.
    nearest = [{True: len(labels), False: len(labels) + 1} for _ in labels]
    for order in (range(len(labels)), range(len(labels) - 1, -1, -1)):
        last: tuple[int, bool] | None = None
        for i in order:
            if labels[i] is not None:
                last = (i, labels[i])
            elif last:
                nearest[i][last[1]] = min(nearest[i][last[1]], abs(i - last[0]))
    keep = [near[True] <= near[False] if label is None else label for label, near in zip(labels, nearest)]
    return " ".join(text for (text, _, _), k in zip(found, keep) if k)


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages``; other columns are ignored.

    Null and empty pages give an empty text; repeated rows stay repeated.
    """
    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            text = batch.pop("html").map(main_text).astype(object)
            yield batch.assign(page_id=batch["page_id"].astype("Int64"), text=text, n_chars=text.map(len).astype("int64"))

    return pages.select("page_id", "url", "html").mapInPandas(extract, SCHEMA)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page in ``pages``."""
    return extract_text(spark.read.parquet(f"{folder}/pages.parquet"))
