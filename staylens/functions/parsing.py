"""Typing rules for raw listing text, as Spark SQL expressions.

``typed_sql(column)`` gives the expression that types one raw text column: the
typed value, or null when the text is null or breaks the column's rule. A value
failed to parse exactly when its text is present and its typed value is null.
Expressions are SQL text so that a 40-column staging projection is built in one
call and compiled whole by Catalyst and whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from staylens.schemas import NULL_TOKENS, RANGES, STAGED_TYPES

_INTEGER = "^-?[0-9]+([.]0)?$"
_DATE = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_MONEY = "^[$]?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)([.][0-9]{1,2})?$"
_RATE = "^[0-9]+([.][0-9]{1,2})?%$"


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def null_tokens_sql(col: str) -> str:
    """The column's text, or null when the whole field is a missing-value token."""
    tokens = ", ".join(_quote(t) for t in NULL_TOKENS)
    return f"CASE WHEN `{col}` IN ({tokens}) THEN NULL ELSE `{col}` END"


def is_null_token(c: Column) -> Column:
    return c.isin(*NULL_TOKENS)


def _matches(text: str, pattern: str) -> str:
    """Whether the whole text fits; a pattern's closing ``$`` alone would let a last line break through."""
    return f"{text} RLIKE '{pattern.removesuffix('$')}\\\\z'"


def _checked(ok: str, value: str) -> str:
    """``value`` only where the text passes ``ok``; a null value (overflow) still fails.

    The value appears once, after the guard, so a conversion is never attempted on
    text that breaks the pattern (failed conversions are the slow path).
    """
    return f"CASE WHEN coalesce({ok}, false) THEN {value} END"


def typed_sql(name: str, text: str | None = None) -> str:
    """SQL typing ``text`` (default: the column ``name``) by the staging rule of ``name``.

    integer: optional '-', digits, optional '.0', fitting the type; date: a real
    yyyy-MM-dd date; money: optional '$', comma groups of three, up to two decimals;
    rate: up to two decimals then '%', 0 to 100; flag: 't' or 'f'; decimal: optional
    '-', digits, at most ``scale`` decimals, within the column's range.
    """
    kind, dtype = STAGED_TYPES[name]
    t = text or f"`{name}`"
    sql_type = dtype.simpleString().upper()
    if kind == "text":
        return t
    if kind == "integer":
        # The guard admits at most one '.', followed by '0', so the text before it is the number.
        return _checked(_matches(t, _INTEGER), f"try_cast(substring_index({t}, '.', 1) AS {sql_type})")
    if kind == "date":
        return _checked(_matches(t, _DATE), f"try_to_date({t}, 'yyyy-MM-dd')")
    if kind == "money":
        return _checked(_matches(t, _MONEY), f"try_cast(translate({t}, '$,', '') AS {sql_type})")
    if kind == "rate":
        value = f"try_cast(TRIM(TRAILING '%' FROM {t}) AS {sql_type})"
        return _checked(_matches(t, _RATE), _in_range(value, 0, 100))
    if kind == "flag":
        return f"CASE {t} WHEN 't' THEN true WHEN 'f' THEN false END"
    value = f"try_cast({t} AS {sql_type})"
    ok = _matches(t, f"^-?[0-9]+([.][0-9]{{1,{dtype.scale}}})?$")
    return _checked(ok, _in_range(value, *RANGES.get(name, (None, None))))


def _in_range(value: str, low, high) -> str:
    """``value`` when it lies within [low, high] (a None bound is open), else null."""
    conds = []
    if low is not None:
        conds.append(f"{value} >= {low}")
    if high is not None:
        conds.append(f"{value} <= {high}")
    if not conds:
        return value
    return f"CASE WHEN {' AND '.join(conds)} THEN {value} END"


def failed_sql(name: str, text: str | None = None) -> str:
    """True when a present text breaks the rule of ``name`` (never true for text columns)."""
    t = text or f"`{name}`"
    if STAGED_TYPES[name][0] == "text":
        return "false"
    return f"({t} IS NOT NULL AND ({typed_sql(name, t)}) IS NULL)"


def duckdb_typed_sql(name: str, text: str) -> str:
    """The same typing rule as ``typed_sql``, written for DuckDB (reference SQL only)."""
    kind, dtype = STAGED_TYPES[name]
    sql_type = dtype.simpleString().upper()
    if kind == "text":
        return text

    def checked(ok: str, value: str) -> str:
        return f"CASE WHEN coalesce(({ok}) AND ({value}) IS NOT NULL, false) THEN {value} END"

    if kind == "integer":
        return checked(f"regexp_full_match({text}, '{_INTEGER[1:-1]}')",
                       f"TRY_CAST(regexp_replace({text}, '[.]0$', '') AS {sql_type})")
    if kind == "date":
        return checked(f"regexp_full_match({text}, '{_DATE[1:-1]}')", f"TRY_CAST({text} AS DATE)")
    if kind == "money":
        return checked(f"regexp_full_match({text}, '{_MONEY[1:-1]}')",
                       f"TRY_CAST(replace(replace({text}, '$', ''), ',', '') AS {sql_type})")
    if kind == "rate":
        value = f"TRY_CAST(regexp_replace({text}, '%$', '') AS {sql_type})"
        return checked(f"regexp_full_match({text}, '{_RATE[1:-1]}') AND {value} BETWEEN 0 AND 100", value)
    if kind == "flag":
        return f"CASE {text} WHEN 't' THEN true WHEN 'f' THEN false END"
    value = f"TRY_CAST({text} AS {sql_type})"
    ok = f"regexp_full_match({text}, '-?[0-9]+([.][0-9]{{1,{dtype.scale}}})?')"
    low, high = RANGES.get(name, (None, None))
    if low is not None:
        ok += f" AND {value} >= {low}"
    if high is not None:
        ok += f" AND {value} <= {high}"
    return checked(ok, value)


def duckdb_null_tokens_sql(col: str) -> str:
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
    return f"CASE WHEN {col} IN ({tokens}) THEN NULL ELSE {col} END"
