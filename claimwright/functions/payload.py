"""Operations on the ``content`` payload, a flat ``map<string,string>``.

Only top-level keys are touched.  A merge lets the right side win; a key that
is absent stays absent unless it is explicitly set.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimwright.functions.money import to_money
from claimwright.functions.text import col_


def empty_map() -> Column:
    return F.create_map().cast("map<string,string>")


def get(m: Column | str, key: str) -> Column:
    """Value of ``key``; NULL when absent."""
    return F.try_element_at(col_(m), F.lit(key))


def has(m: Column | str, key: str) -> Column:
    return F.coalesce(F.map_contains_key(col_(m), F.lit(key)), F.lit(False))


def missing_or_null(m: Column | str, key: str) -> Column:
    return get(m, key).isNull()


def missing_null_or_empty(m: Column | str, key: str) -> Column:
    return F.coalesce(get(m, key), F.lit("")) == ""


def build(values: Mapping[str, Column | str | None]) -> Column:
    """A map of literal keys to column (or literal text) values."""
    parts: list[Column] = []
    for k, v in values.items():
        parts.append(F.lit(k))
        if isinstance(v, Column):
            parts.append(v.cast("string"))
        else:
            parts.append(F.lit(v).cast("string"))
    return F.create_map(*parts) if parts else empty_map()


def merge(m: Column | str, patch: Column) -> Column:
    """Shallow merge; keys of ``patch`` replace those of ``m``.  A NULL patch keeps ``m``."""
    base = F.coalesce(col_(m), empty_map())
    merged = F.map_concat(F.map_filter(base, lambda k, _v: ~F.array_contains(F.map_keys(patch), k)), patch)
    return F.when(patch.isNull(), col_(m)).otherwise(merged)


def set_keys(m: Column | str, values: Mapping[str, Column | str | None]) -> Column:
    """Set literal keys (added if absent); one pass over ``m`` with a literal key set."""
    keys = list(values)
    base = F.coalesce(col_(m), empty_map())
    return F.map_concat(F.map_filter(base, lambda k, _v: ~k.isin(keys)), build(values))


def set_present(m: Column | str, values: Mapping[str, Column]) -> Column:
    """Set each key only where its new value is not NULL (absent stays absent).

    The per-key test compares with literal keys and row values, so the patch
    map is not rebuilt for every key of the payload."""
    base = F.coalesce(col_(m), empty_map())

    def replaced(k: Column) -> Column:
        hit = F.lit(False)
        for key, v in values.items():
            hit = hit | ((k == F.lit(key)) & v.isNotNull())
        return hit

    patch = F.map_filter(build(values), lambda _k, v: v.isNotNull())
    return F.map_concat(F.map_filter(base, lambda k, _v: ~replaced(k)), patch)


def drop_keys(m: Column | str, keys: Iterable[str]) -> Column:
    ks = list(keys)
    return F.map_filter(col_(m), lambda k, _v: ~k.isin(ks))


def drop_where(m: Column | str, pred) -> Column:
    """Remove keys for which ``pred(key)`` is true."""
    return F.map_filter(col_(m), lambda k, _v: pred(k))


def last_value_wins(m: Column | str) -> Column:
    """Collapse repeated keys of a parsed map, keeping each key's last value."""
    mc = col_(m)
    keys = F.array_distinct(F.map_keys(mc))
    dedup = F.map_from_arrays(
        keys,
        F.transform(keys, lambda k: F.element_at(F.filter(F.map_entries(mc), lambda e: e["key"] == k), -1)["value"]),
    )
    return F.when(F.size(keys) == F.size(mc), mc).otherwise(dedup)


def line_charge_values(m: Column | str) -> Column:
    """Service-line charge amounts: keys containing ``LX`` and ``charge`` but not ``non_covered``."""
    lines = F.map_filter(
        col_(m),
        lambda k, _v: k.contains("LX") & k.contains("charge") & ~k.contains("non_covered"),
    )
    return F.filter(F.transform(F.map_values(lines), lambda v: to_money(v)), lambda x: x.isNotNull())


def sum_line_charges(m: Column | str) -> Column:
    """Sum of the line charges as decimal; 0 when there are none."""
    vals = line_charge_values(m)
    return F.aggregate(vals, F.lit(0).cast("decimal(28,2)"), lambda acc, x: (acc + x).cast("decimal(28,2)")).cast("decimal(18,2)")


def line_charge_count(m: Column | str) -> Column:
    return F.size(line_charge_values(m))


def to_json_text(m: Column | str) -> Column:
    return F.to_json(col_(m))
