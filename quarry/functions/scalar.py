"""Scalar Column functions built from Spark's native expressions.

Everything here stays inside the JVM and whole-stage code generation; none of
these functions calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _c(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def nan_to_null(col: ColumnOrName) -> Column:
    """NaN becomes null, so that comparisons and aggregates treat it as missing."""
    c = _c(col)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def abs_difference(a: ColumnOrName, b: ColumnOrName) -> Column:
    """|a - b|; null if either side is null."""
    return F.abs(_c(a) - _c(b))


def round_even(x: ColumnOrName, scale: int = 0) -> Column:
    """Round half to even, like Python's ``round``."""
    return F.bround(_c(x), scale)


def array_mean(arr: ColumnOrName) -> Column:
    """Mean of a numeric array cell; null for a null or empty array."""
    a = _c(arr)
    total = F.aggregate(a, F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double"))
    return F.try_divide(total, F.array_size(a).cast("double"))


def char_count(s: ColumnOrName) -> Column:
    """Length in code points."""
    return F.char_length(_c(s))


# Whitespace as Python's str.split() understands it, spelled out so that Java,
# Python and DuckDB agree: ASCII 0x09-0x0D, 0x1C-0x20, 0x85, 0xA0, 0x1680,
# 0x2000-0x200A, 0x2028, 0x2029, 0x202F, 0x205F, 0x3000.
WHITESPACE_CLASS = (r"\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
                    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}")
NON_SPACE_RUN = f"[^{WHITESPACE_CLASS}]+"


def words(s: ColumnOrName) -> Column:
    """Maximal runs of non-white-space characters, with no empty tokens."""
    return F.regexp_extract_all(_c(s), F.lit(NON_SPACE_RUN), 0)


def word_count(s: ColumnOrName) -> Column:
    return F.array_size(words(s))


def mean_word_length(s: ColumnOrName) -> Column:
    """Mean code-point length of the tokens of ``words``; null when there are none."""
    return array_mean(F.transform(words(s), lambda w: F.char_length(w)))


def keep_alphanumeric(s: ColumnOrName) -> Column:
    """Keep Unicode letters, numbers and the plain space; everything else is deleted."""
    return F.regexp_replace(_c(s), r"[^\p{L}\p{N} ]", "")


def lower_strip(s: ColumnOrName) -> Column:
    """Unicode lower case, then remove leading and trailing spaces."""
    return F.btrim(F.lower(_c(s)), F.lit(" "))


def strip_from_url(s: ColumnOrName, marker: str = "http") -> Column:
    """Delete from the first occurrence of ``marker`` to the end."""
    c = _c(s)
    at = F.instr(c, marker)
    return F.when(at > 0, F.substring(c, F.lit(1), at - 1)).otherwise(c)


def strip_link_tokens(s: ColumnOrName, marker: str = "http") -> Column:
    """Delete only the space-free token that starts at each ``marker``."""
    return F.regexp_replace(_c(s), f"{marker}[^ ]*", "")


def clean_text(s: ColumnOrName, links: str = "cut_rest") -> Column:
    """Letters, numbers and spaces only, lower-cased and trimmed, then cut at the first link.

    ``links='cut_rest'`` removes a link and all later text; ``links='token'``
    removes only the link token itself.
    """
    base = lower_strip(keep_alphanumeric(s))
    if links == "token":
        return strip_link_tokens(base)
    return strip_from_url(base)


def space_tokens(s: ColumnOrName) -> Column:
    """Split a cleaned text on spaces, dropping empty tokens."""
    return F.filter(F.split(_c(s), " "), lambda t: t != "")


def label_threshold(col: ColumnOrName, cut: float, above: str, otherwise: str) -> Column:
    """``above`` when col > cut, else ``otherwise`` (a null value takes ``otherwise``)."""
    return F.when(_c(col) > F.lit(cut), F.lit(above)).otherwise(F.lit(otherwise))


def label_missing(col: ColumnOrName, missing: str, present: Column | None = None) -> Column:
    """``missing`` for a null value, else ``present`` (default: the value as text)."""
    c = _c(col)
    return F.when(c.isNull(), F.lit(missing)).otherwise(present if present is not None else c.cast("string"))


def request_url(template: str, value: ColumnOrName) -> Column:
    """Fill the ``{}`` of a URL template with ``value``, every space becoming '+'."""
    before, _, after = template.partition("{}")
    return F.concat(F.lit(before), F.replace(_c(value), F.lit(" "), F.lit("+")), F.lit(after))


def parse_decimal(text: ColumnOrName) -> Column:
    """A trimmed number with either '.' or ',' as decimal point; null when not a number."""
    t = F.trim(F.replace(_c(text), F.lit(","), F.lit(".")))
    return F.when(t.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), t.try_cast("double"))
