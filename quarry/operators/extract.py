"""Extraction from stored HTML pages and JSON replies.

HTML is parsed inside ``mapInPandas`` tasks with Python's standard
``html.parser`` tokenizer, which copes with unclosed tags, void elements and
markup inside scripts.  Everything after extraction (numbers, URLs, joins,
de-duplication) is done with Spark expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from html.parser import HTMLParser
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())


class _PageParser(HTMLParser):
    """Reads marked sections (``<![...``) as comments, as browsers do, instead of failing on unknown ones."""

    def __init__(self):
        super().__init__(convert_charrefs=True)

    def parse_marked_section(self, i, report=1):
        return self.parse_bogus_comment(i, report)


class CardParser(_PageParser):
    """Collects, per element with class ``card_class``, the first match of each field.

    ``fields`` maps a field name to (tag or None, class, attribute or None):
    the field is the text of the first element inside the card with that
    class (and tag, when given), or the value of the attribute when given.

    A card may stand inside another one, as it does after a card that is never
    closed.  A field belongs to the innermost open card.
    """

    def __init__(self, card_class: str, fields: dict[str, tuple[str | None, str, str | None]]):
        super().__init__()
        self.card_class = card_class
        self.fields = fields
        self.cards: list[dict[str, str | None]] = []
        self.open_tags: list[str] = []
        self.open_cards: list[tuple[int, dict]] = []  # depth of the card's element, its fields
        self.open_texts: list[tuple[int, dict, str, list[str]]] = []  # depth, card, field, pieces of text

    def handle_starttag(self, tag, attrs):
        attrs = dict(reversed(attrs))  # of a repeated attribute the first counts
        classes = (attrs.get("class") or "").split()
        depth = len(self.open_tags)
        if self.card_class in classes:
            self.cards.append(dict.fromkeys(self.fields))
            self.open_cards.append((depth, self.cards[-1]))
        elif self.open_cards:
            self._match_fields(tag, attrs, classes, depth)
        self.open_tags.append(tag)
        if tag in VOID_TAGS:
            self._close_down_to(depth)

    def _match_fields(self, tag, attrs, classes, depth):
        card = self.open_cards[-1][1]
        being_read = [name for _, owner, name, _ in self.open_texts if owner is card]
        for name, (wanted_tag, wanted_class, attr) in self.fields.items():
            if card[name] is not None or name in being_read or wanted_class not in classes or wanted_tag not in (None, tag):
                continue
            if attr is None:
                self.open_texts.append((depth, card, name, []))
            elif attr in attrs:
                card[name] = attrs[attr] or ""

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self._close_down_to(len(self.open_tags) - 1)

    def handle_endtag(self, tag):
        if tag in self.open_tags:
            self._close_down_to(len(self.open_tags) - 1 - self.open_tags[::-1].index(tag))

    def handle_data(self, data):
        for *_, pieces in self.open_texts:
            pieces.append(data)

    def _close_down_to(self, depth: int):
        del self.open_tags[depth:]
        while self.open_texts and self.open_texts[-1][0] >= depth:
            _, card, name, pieces = self.open_texts.pop()
            card[name] = "".join(pieces).strip()
        while self.open_cards and self.open_cards[-1][0] >= depth:
            self.open_cards.pop()

    def close(self):
        super().close()
        self._close_down_to(0)


class FirstAttributeParser(_PageParser):
    """The value of ``attr`` on the first start tag that carries it."""

    def __init__(self, attr: str):
        super().__init__()
        self.attr = attr
        self.value = None

    def handle_starttag(self, tag, attrs):
        if self.value is None:
            for k, v in attrs:
                if k == self.attr:
                    self.value = v if v is not None else ""
                    return


def extract_cards(df: DataFrame, key: str, html: str, base_url: str, card_class: str,
                  fields: dict[str, tuple[str | None, str, str | None]], link_field: str | None = None,
                  carry: Sequence[str] = ()) -> DataFrame:
    """One row per card of each page: ``key``, 0-based ``position``, the fields, and ``url``.

    ``url`` is ``link_field`` resolved against the page's ``base_url`` by
    standard URL resolution (absolute links unchanged, query strings kept).
    ``carry`` names string columns of the page copied onto each of its cards
    (so no join back to the pages is needed).
    """
    names = list(fields)
    carry = [c for c in carry if c not in (key, html)]

    def parse(batches):
        for pdf in batches:
            out = []
            extra = [pdf[c] for c in carry]
            for row in zip(pdf[key], pdf[html], pdf[base_url], *extra, strict=True):
                k, page, base = row[:3]
                copied = dict(zip(carry, row[3:], strict=True))
                p = CardParser(card_class, fields)
                p.feed(page or "")
                p.close()
                for i, card in enumerate(p.cards):
                    link = card.get(link_field) if link_field else None
                    url = urljoin(base, link) if link is not None and base is not None else None
                    out.append({key: k, "position": i, **copied, **card, "url": url})
            yield pd.DataFrame(out, columns=[key, "position", *carry, *names, "url"])

    schema = (f"{key} bigint, position int, " + "".join(f"{c} string, " for c in carry)
              + ", ".join(f"{n} string" for n in names) + ", url string")
    source_cols = list(dict.fromkeys([key, html, base_url, *carry]))
    return df.select(*source_cols).mapInPandas(parse, schema)


def first_attribute(df: DataFrame, html: str, attr: str, out: str) -> DataFrame:
    """``df`` with ``html`` replaced by ``out``: the value of ``attr`` on the first element that has it."""

    def parse(batches):
        for pdf in batches:
            values = []
            for page in pdf[html]:
                p = FirstAttributeParser(attr)
                p.feed(page or "")
                p.close()
                values.append(p.value)
            yield pdf.drop(columns=html).assign(**{out: values})

    schema = T.StructType([*df.drop(html).schema.fields, T.StructField(out, T.StringType())])
    return df.mapInPandas(parse, schema)


def split_coordinates(text: Column) -> tuple[Column, Column]:
    """Latitude and longitude from "lat,lon"; both null unless two parts parse as numbers."""
    parts = F.split(text, ",")
    number = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

    def part(i: int) -> Column:
        p = F.get(parts, i)
        return F.when(p.rlike(number), F.trim(p).try_cast("double"))

    lat, lon = part(0), part(1)
    ok = (F.size(parts) >= 2) & lat.isNotNull() & lon.isNotNull()
    return F.when(ok, lat), F.when(ok, lon)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row per ``keys`` by ``order`` (a max_by over the order, with no window)."""
    cols = [c for c in df.columns]
    rank = F.struct(*order)
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in cols]), rank).alias("r"))
    return picked.select("r.*")
