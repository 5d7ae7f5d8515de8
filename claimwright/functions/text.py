"""Text expressions used across the jobs.  All are built-in Spark functions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WS_EDGES = r"^\s+|\s+$"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing whitespace of any kind (tabs, newlines too)."""
    return F.regexp_replace(col_(c), _WS_EDGES, "")


def collapse_ws(c: Column | str) -> Column:
    """Collapse whitespace runs to one space and strip the ends."""
    return strip_ws(F.regexp_replace(col_(c), r"\s+", " "))


def clean_text(c: Column | str, drop: str = "", upper: bool = False) -> Column:
    """Strip whitespace, delete every character listed in ``drop``, optionally upper-case."""
    out = strip_ws(c)
    if drop:
        out = F.translate(out, drop, "")
    if upper:
        out = F.upper(out)
    return out


def empty_to_null(c: Column | str) -> Column:
    return F.nullif(col_(c), F.lit(""))


def digits_only(c: Column | str) -> Column:
    return F.regexp_replace(col_(c), r"\D", "")


def account_of(pat_acct: Column | str) -> Column:
    """The account of an account text, without the visit after its first ``/``."""
    return F.substring_index(col_(pat_acct), "/", 1)


def concat_text(*parts: Column | str) -> Column:
    """Concatenate, treating NULL parts as empty text (separators are kept).

    Plain strings are literals; pass columns for values.
    """
    cols = [F.coalesce(p, F.lit("")) if isinstance(p, Column) else F.lit(p) for p in parts]
    return F.concat(*cols)


def normalized_fax(c: Column | str) -> Column:
    """Fax with hyphens removed, then its last 10 characters when longer."""
    f = F.replace(col_(c), F.lit("-"), F.lit(""))
    return F.when(F.length(f) > 10, F.substring(f, -10, 10)).otherwise(f)


def display_fax(normalized: Column | str) -> Column:
    """``555-010-0199`` form of a normalized fax: first 3, next 3, last 4 characters."""
    n = col_(normalized)
    return F.concat(F.substring(n, 1, 3), F.lit("-"), F.substring(n, 4, 3), F.lit("-"), F.right(n, F.lit(4)))


def format_fax(c: Column | str) -> Column:
    return display_fax(normalized_fax(c))


def issue_count(c: Column | str) -> Column:
    """Number of non-blank ``;``-separated items (0 for NULL)."""
    return F.coalesce(F.size(F.filter(F.split(col_(c), ";"), lambda x: strip_ws(x) != "")), F.lit(0))


def hold_flag(c: Column | str) -> Column:
    """``N`` when the hold text names exactly one issue, else ``Y``."""
    return F.when(issue_count(c) == 1, F.lit("N")).otherwise(F.lit("Y"))


def yyyymmdd(c: Column | str) -> Column:
    """Parse ``yyyyMMdd`` text to a date; NULL when not exactly a valid date."""
    s = col_(c)
    return F.when(s.rlike(r"^\d{8}$"), F.try_to_date(s, "yyyyMMdd"))


def first_digit_run(c: Column | str) -> Column:
    return F.regexp_extract(col_(c), r"(\d+)", 1)


def file_date(file_name: Column | str) -> Column:
    """Date named by the first digit run of a file name (``alerts_20220121_x.txt``)."""
    return yyyymmdd(first_digit_run(file_name))


def date_text(c: Column | str) -> Column:
    return F.date_format(col_(c), "yyyyMMdd")
