"""Secret scan of texts: known formats and sliding-window entropy, in SQL functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Known formats: kind -> (pattern, group whose length counts, least length).
FORMATS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    # The same runs as [0-9a-f]+ of 24 or more, without stopping at every short one.
    "hex": (r"(?<![0-9a-f])[0-9a-f]{24,}", 0, 24),
}
KINDS = [*FORMATS, "entropy"]
# Candidate strings of the entropy scan, its window, and the entropy in bits per character that a
# window must reach, by the class of the candidate's characters: 99% of random strings do.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
# Windows that start in one part of a long candidate.
PART = 100
CLASSES = [
    ("digits", r"^[0-9_=-]+$", 2.5),
    ("hex", r"^[0-9a-fA-F-]+$", 2.88),
    ("letters", r"^[A-Za-z]+$", 3.2),
    ("letters and digits", r"^[A-Za-z0-9]+$", 3.4),
    ("base64", r"", 3.6),
]
# Harmless strings that look random: placeholders, UUIDs, alphabets, dates, paths and slugs of plain words.
ALLOWED = (
    r"(?i:example|placeholder|changeme|your[_-]?(key|token|secret)|x{6,}"
    r"|^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"
    r"|abcdefghij|0123456789)"
    r"|^[0-9]{4}[-_/][0-9]{2}[-_/][0-9]{2}"
    r"|^[/_=-]*+(?:(?:[A-Z]++|(?:[A-Z]?[a-z]{2,}+)++|[A-Za-z])[0-9]{0,4}+[/_=-]++)++"
    r"(?:[A-Z]++|(?:[A-Z]?[a-z]{2,}+)++|[A-Za-z])?[0-9]{0,4}$"
)
# Long words have as much entropy as random letters. What tells them apart are pairs of letters that
# words hardly ever have: random letters have three of them close together.
WORDS = r"^[/_=-]*+(?:[A-Za-z]++[0-9]{0,4}+(?:[/_=-]++|$))++$"
RARE_PAIR = (
    r"(?=[a-z]{2})(?![aeiouy]|.[aeiouy]|b[blrst]|c[chklrst]|d[dghlmnrstvw]"
    r"|f[bfghklmnprstvwz]|g[ghlnrst]|h[bfghklmnprstvwz]|k[klnrst]|l[bcdfghklmnpstvz]|m[bflmnpst]"
    r"|n[bcdfghjklmnpqrstvwz]|p[fhlprst]|r[bcdfghklmnpqrstvwz]"
    r"|s[bcdfghklmnpqrstvwz]|t[bcfghklmnprstvwz]|w[hlnrs]|x[cpt]|z[twz])[a-z]"
)
RANDOM_LETTERS = rf"(?i)(?:{RARE_PAIR}[a-z/_=-]{{0,12}}?){{2}}{RARE_PAIR}"


def _matches(text: Column, kind: str, pattern: str, group: int = 0, least: int = 0) -> Column:
    """Matches whose ``group`` has ``least`` characters, with their place: (start, end, kind, match, checked group).

    The text between matches and the matches themselves alternate, so adding up
    their lengths gives each start in code points.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    checked = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    pairs = F.arrays_zip(F.split(text, pattern).alias("gap"), found.alias("match"), checked.alias("checked"))
    walked = F.aggregate(
        F.filter(pairs, lambda p: p["match"].isNotNull()),
        F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans")),
        lambda seen, p: F.struct(
            (seen["at"] + F.length(p["gap"]) + F.length(p["match"])).alias("at"),
            F.concat(seen["spans"], F.array(F.struct(
                (seen["at"] + F.length(p["gap"])).alias("start"),
                (seen["at"] + F.length(p["gap"]) + F.length(p["match"])).alias("end"),
                F.lit(kind).alias("kind"), p["match"].alias("match"), p["checked"].alias("checked"),
            ))).alias("spans"),
        ),
    )["spans"]
    walked = F.filter(walked, lambda m: F.length(m["checked"]) >= least)
    return F.when(text.rlike(pattern), walked).otherwise(F.array().cast(SPANS))


SPANS = "array<struct<start:int,end:int,kind:string,match:string,checked:string>>"


def window_entropy(text: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any ``window`` characters in a row.

    The window slides by one character: the counts of the entering and of the
    leaving character change by one, and only their terms c log2 c of the
    running sum are replaced. A shorter text is one window. What all steps read
    is passed along, as Spark would work it out anew in each of them.
    """
    chars = F.split(text, "")
    alphabet = F.array_distinct(chars)
    codes = F.transform(chars, lambda c: F.array_position(alphabet, c).cast("int"))

    def term(count: Column) -> Column:
        return F.when(count > 1, count * F.log2(count)).otherwise(0.0)

    def slide(seen: Column, i: Column) -> Column:
        codes, width = seen["codes"], seen["width"]
        entering = F.element_at(codes, i)
        leaving = F.when(i > width, F.element_at(codes, F.greatest(i - width, F.lit(1)))).otherwise(0)
        more = F.element_at(seen["counts"], entering)
        fewer = F.when(leaving > 0, F.element_at(seen["counts"], F.greatest(leaving, F.lit(1)))).otherwise(0)
        same = entering == leaving
        total = seen["sum"] + F.when(same, 0.0).otherwise(
            term(more + 1) - term(more) + F.when(leaving > 0, term(fewer - 1) - term(fewer)).otherwise(0.0))
        counts = F.transform(seen["counts"], lambda c, k: (
            c + F.when(k + 1 == entering, 1).otherwise(0) - F.when(k + 1 == leaving, 1).otherwise(0)))
        entropy = F.when(i >= width, F.log2(width) - total / width).otherwise(0.0)
        return F.struct(counts.alias("counts"), total.alias("sum"), F.greatest(seen["best"], entropy).alias("best"),
                        codes.alias("codes"), width.alias("width"))

    start = F.struct(
        F.transform(alphabet, lambda c: F.lit(0)).alias("counts"), F.lit(0.0).alias("sum"), F.lit(0.0).alias("best"),
        codes.alias("codes"), F.least(F.length(text), F.lit(window)).alias("width"))
    return F.when(F.length(text) > 0, F.aggregate(F.sequence(F.lit(1), F.length(text)), start, slide)["best"])


def entropy_reaches(text: Column, bits: Column, window: int = WINDOW) -> Column:
    """Whether some ``window`` characters in a row have ``bits`` of entropy per character.

    The text is read in parts that overlap by a window less one, up to the first
    that holds such a window, so the time grows with its length alone.
    """
    parts = F.transform(F.sequence(F.lit(1), F.greatest(F.length(text) - window + 1, F.lit(1)), F.lit(PART)),
                        lambda at: F.substring(text, at, F.lit(PART + window - 1)))
    return F.exists(parts, lambda part: window_entropy(part, window) >= bits)


def looks_random(text: Column) -> Column:
    """Whether a candidate reaches its character class's entropy and is neither allow-listed nor made of words."""
    needed = F.lit(None).cast("double")
    for _, pattern, bits in reversed(CLASSES):
        needed = F.lit(bits) if not pattern else F.when(text.rlike(pattern), bits).otherwise(needed)
    words = text.rlike(WORDS) & ~text.rlike(RANDOM_LETTERS)
    return ~text.rlike(ALLOWED) & ~words & entropy_reaches(text, needed)


def find_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``secrets``: an array of (start, end, kind, match), by start, then kind.

    Positions are code points, ends exclusive. Kinds are ``assign`` (a value given
    to a password, token or key), ``access`` (access key ids), ``hex`` (long
    lower-case hexadecimal runs) and ``entropy`` (other random-looking strings
    that no earlier kind overlaps). Null and empty texts have no secrets; other
    columns and repeated rows stay as they are.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    known = F.concat(*[_matches(text, kind, *rule) for kind, rule in FORMATS.items()])
    rows = docs.drop("_known", "_likely", "secrets").withColumns(
        {"_known": known, "_likely": _matches(text, "entropy", CANDIDATE)})
    fresh = F.filter("_likely", lambda m: ~F.exists(
        "_known", lambda k: (k["start"] < m["end"]) & (m["start"] < k["end"])) & looks_random(m["match"]))
    order = F.array(*map(F.lit, KINDS))
    ranked = F.transform(F.concat("_known", fresh), lambda m: F.struct(
        m["start"].alias("start"), F.array_position(order, m["kind"]).alias("rank"), m["end"].alias("end"),
        m["kind"].alias("kind"), m["match"].alias("match")))
    found = F.transform(F.array_sort(ranked), lambda m: F.struct(
        m["start"].alias("start"), m["end"].alias("end"), m["kind"].alias("kind"), m["match"].alias("match")))
    return rows.withColumn("secrets", found).drop("_known", "_likely")


def mask_secrets(docs: DataFrame, text_col: str = "text", mask: str = "[secret]") -> DataFrame:
    """Replace every secret in the text by ``mask``; overlapping ones by a single mask."""
    text = F.col(text_col)
    masked = F.aggregate(
        F.col("secrets"), F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("kept")),
        lambda seen, s: F.struct(
            F.greatest(seen["at"], s["end"]).alias("at"),
            F.when(s["start"] < seen["at"], seen["kept"]).otherwise(F.concat(seen["kept"], F.array(
                F.substring(text, seen["at"] + 1, s["start"] - seen["at"]), F.lit(mask)))).alias("kept")),
        lambda seen: F.concat(F.array_join(seen["kept"], ""), F.substring(text, seen["at"] + 1, F.length(text))))
    found = find_secrets(docs, text_col)
    return found.withColumn(text_col, F.when(F.size("secrets") > 0, masked).otherwise(text)).drop("secrets")


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
