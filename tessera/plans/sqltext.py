"""SQL text of the cleaning rules, for the DuckDB restatements of the jobs.

The restatements express each job in plain SQL over the feed tables so
tests can compare the Spark result with an independent computation.
"""

from __future__ import annotations

from tessera.functions.text import WHITESPACE_CLASS


def strip(x: str) -> str:
    return f"NULLIF(regexp_replace({x}, '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g'), '')"


def upper_strip(x: str) -> str:
    return f"upper({strip(x)})"


def pad_code(x: str) -> str:
    s = strip(x)
    return (
        f"CASE WHEN length({s}) >= 4 THEN {s} "
        f"WHEN left({s}, 1) IN ('-', '+') THEN left({s}, 1) || lpad(substr({s}, 2), 3, '0') "
        f"ELSE lpad({s}, 4, '0') END"
    )


def integer(x: str) -> str:
    s = strip(x)
    whole = f"split_part({s}, '.', 1)"
    return (
        f"(CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+(\\.0*)?|\\.0+)') THEN "
        f"CASE WHEN {whole} IN ('', '+', '-') THEN CAST(0 AS BIGINT) ELSE TRY_CAST({whole} AS BIGINT) END END)"
    )


def _amount_text(x: str) -> str:
    return f"replace({strip(x)}, '.', '')"


def amount_valid(x: str) -> str:
    return f"regexp_full_match({_amount_text(x)}, '-?([0-9]+,?[0-9]*|,[0-9]+)')"


def amount(x: str) -> str:
    return (
        f"(CASE WHEN {amount_valid(x)} "
        f"THEN TRY_CAST(replace({_amount_text(x)}, ',', '.') AS DECIMAL(15,2)) END)"
    )


def amount_overflow(x: str) -> str:
    return f"COALESCE({amount_valid(x)} AND {amount(x)} IS NULL, false)"


def day_first_date(x: str) -> str:
    s = strip(x)
    return (
        f"(CASE WHEN regexp_full_match({s}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({s}, '%d/%m/%Y') AS DATE) END)"
    )


def day_first_timestamp(x: str) -> str:
    s = strip(x)
    return (
        f"(CASE WHEN regexp_full_match({s}, "
        f"'[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime({s}, '%d/%m/%Y %H:%M:%S') END)"
    )


def modality(x: str) -> str:
    u = upper_strip(x)
    return (
        f"(CASE WHEN {u} IN ('CRÉDITO', 'CREDITO') THEN 'CREDITO' "
        f"WHEN {u} IN ('DÉBITO', 'DEBITO') THEN 'DEBITO' END)"
    )
