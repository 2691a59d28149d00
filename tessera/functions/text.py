"""Text cleaning expressions: stripping, case, code padding, category maps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of a value: ASCII white space, the
# information separators, next line, no-break space and the Unicode spaces,
# line and paragraph separators. The same class works in Java regex and RE2.
WHITESPACE_CLASS = (
    r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
# The same characters listed one by one, for trimming without a regex.
WHITESPACE_CHARS = (
    " \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Raw modality spellings, after stripping and upper-casing, mapped to the
# two stored modalities. Anything else (such as '0' or 'CR?DITO') is NULL.
MODALITY_MAP = {
    "CRÉDITO": "CREDITO",
    "CREDITO": "CREDITO",
    "DÉBITO": "DEBITO",
    "DEBITO": "DEBITO",
}

MODALITIES = ("CREDITO", "DEBITO")

# Field texts a delimited file uses for a missing value.
NULL_TOKENS = ("NA", "NaN", "null", "NULL", "N/A")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Remove surrounding white space; text left empty becomes NULL."""
    return F.nullif(F.btrim(_col(c), F.lit(WHITESPACE_CHARS)), F.lit(""))


def has_text(c: Column | str) -> Column:
    """Whether ``strip_text`` leaves anything."""
    return F.coalesce(F.btrim(_col(c), F.lit(WHITESPACE_CHARS)) != "", F.lit(False))


def stripped_text(c: Column | str, stripped: bool) -> Column:
    """``c`` itself if it is already ``stripped``, else without surrounding white space."""
    return _col(c) if stripped else strip_text(c)


def normalize_text(c: Column | str, stripped: bool = False) -> Column:
    """Strip and upper-case with full Unicode case mapping; accents stay."""
    return F.upper(stripped_text(c, stripped))


def zero_pad_code(c: Column | str, width: int = 4, stripped: bool = False) -> Column:
    """Left-pad a code with zeros to ``width`` characters, never truncating.

    A leading sign stays in front of the zeros ('-7' gives '-007'), and text
    that is empty after stripping is NULL.
    """
    s = stripped_text(c, stripped)
    signed = s.startswith("-") | s.startswith("+")
    return (
        F.when(F.length(s) >= width, s)
        .when(signed, F.concat(F.substring(s, 1, 1), F.lpad(F.substring(s, 2, width), width - 1, "0")))
        .otherwise(F.lpad(s, width, "0"))
    )


def map_modality(c: Column | str, stripped: bool = False) -> Column:
    """Normalize a raw modality spelling to CREDITO, DEBITO or NULL."""
    s = normalize_text(c, stripped)
    expr = None
    for target in MODALITIES:
        spellings = [k for k, v in MODALITY_MAP.items() if v == target]
        cond = s.isin(*spellings)
        expr = F.when(cond, F.lit(target)) if expr is None else expr.when(cond, F.lit(target))
    return expr


def null_token(c: Column | str) -> Column:
    """NULL for empty fields and the usual missing-value tokens; else the text."""
    c = _col(c)
    return F.when((c == "") | c.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)
