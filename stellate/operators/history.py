"""Members that change over time: their versions, and the one valid on a row's date."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stellate.functions.text import col


def member_versions(records: DataFrame, keys: Sequence[str], at: str, attrs: Sequence[str]) -> DataFrame:
    """Versions of members from dated records: the keys, attributes, ``valid_from`` and ``valid_to``.

    ``records`` has one row per member and date ``at``.  Successive records with
    equal attributes (NULL equals NULL) are one version, which holds until the next
    one begins; the last one's ``valid_to`` is NULL.
    """
    in_order = Window.partitionBy(*[col(k) for k in keys]).orderBy(col(at))
    now = F.struct(*[col(a) for a in attrs])
    changed = records.withColumn("__changed", ~now.eqNullSafe(F.lag(now).over(in_order))).where("__changed")
    return changed.select(*[col(k) for k in keys], *[col(a) for a in attrs], col(at).alias("valid_from"),
                          F.lead(col(at)).over(in_order).alias("valid_to"))


def join_valid(rows: DataFrame, versions: DataFrame, keys: Sequence[str], at: str) -> DataFrame:
    """``rows``, each with the columns of its member's version that was valid on its date ``at``.

    ``keys`` match NULL with NULL.  Versions of a member must not overlap, so every
    row appears once; without a date or a valid version the added columns are
    NULL.  Versions are listed under every month they touch, which makes this a
    join by member and month: a member with a large part of all rows is dealt out
    by month, and adaptive execution can split it further.
    """
    added = [c for c in versions.columns if c not in keys]
    first, last = rows.agg(F.min(col(at)), F.max(col(at))).first()
    if first is None:
        return rows.select("*", *[F.lit(None).cast(versions.schema[c].dataType).alias(c) for c in added])
    touched = versions.where((F.col("valid_from") <= F.lit(last)) & (
        F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(first))))
    begin = F.trunc(F.greatest("valid_from", F.lit(first)), "month")
    end = F.trunc(F.least(F.date_sub("valid_to", 1), F.lit(last)), "month")  # least() passes over NULL
    named = touched.select(
        *[col(k).alias(f"__key{i}") for i, k in enumerate(keys)], *[col(c).alias(f"__added{i}") for i, c in enumerate(added)],
        F.explode(F.sequence(begin, end, F.expr("interval 1 month"))).alias("__month"))
    start, stop = (F.col(f"__added{added.index(c)}") for c in ("valid_from", "valid_to"))
    same = reduce(lambda a, b: a & b, [col(k).eqNullSafe(F.col(f"__key{i}")) for i, k in enumerate(keys)])
    valid = same & (F.trunc(col(at), "month") == F.col("__month")) & (col(at) >= start) & (stop.isNull() | (col(at) < stop))
    return rows.join(named, valid, "left").select(
        *[col(c) for c in rows.columns], *[F.col(f"__added{i}").alias(c) for i, c in enumerate(added)])
