"""How many rows each rule of a job saw, changed and left."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def write_counted(df: DataFrame, path: str, rules: dict[str, tuple[Column, Column]], drop: tuple[str, ...] = ()) -> dict[str, dict[str, int]]:
    """Write ``df`` as Parquet and count its rows per rule on the way, so that nothing is read again.

    A rule is a pair of conditions: whether it saw the row and whether it changed it.  They may
    use the columns in ``drop``, which aren't written.  The rows are counted in the tasks
    that write them, and a task that ran twice counts once."""
    counted = Observation()
    conditions = {(rule, part): c for rule, (sees, changes) in rules.items() for part, c in (("seen", sees), ("changed", sees & changes))}
    names = {key: f"c{i}" for i, key in enumerate(conditions)}
    df.observe(counted, *[F.count_if(c).alias(names[key]) for key, c in conditions.items()]).drop(*drop).write.mode("overwrite").parquet(path)
    found = {key: counted.get.get(name, 0) for key, name in names.items()}
    return {rule: {"seen": found[rule, "seen"], "changed": found[rule, "changed"], "remaining": found[rule, "seen"] - found[rule, "changed"]} for rule in rules}
