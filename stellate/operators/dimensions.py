"""Dimension specs, member extraction and the key join."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stellate.functions.text import col
from stellate.sources.sizes import BROADCAST_BYTES, if_small

FACT = "fact"
_NAME = re.compile(r"[A-Za-z0-9][A-Za-z0-9_-]*")


def is_plain_name(name: str) -> bool:
    """Whether a table name is one plain path segment."""
    return isinstance(name, str) and _NAME.fullmatch(name) is not None


class SpecError(ValueError):
    """A dimension spec list that cannot be built; ``reason`` names the rule."""

    def __init__(self, reason: str, message: str):
        super().__init__(message)
        self.reason = reason


@dataclass(frozen=True)
class Dimension:
    """A dimension: its table name and the attribute columns it takes over."""

    name: str
    attrs: tuple[str, ...]

    def __init__(self, name: str, attrs: Sequence[str]):
        object.__setattr__(self, "name", name)
        object.__setattr__(self, "attrs", tuple(attrs))

    @property
    def key(self) -> str:
        return f"{self.name}_id"


def validate_specs(specs: Sequence[Dimension], columns: Sequence[str]) -> None:
    """Check specs in build order against the source columns; raise :class:`SpecError`.

    A spec may name the key of an earlier spec as an attribute (snowflake).
    Names must be plain path segments, unique, and not ``fact``; attributes
    must exist and belong to one spec; a new key must not clash with a column.
    """
    available = list(columns)
    seen_names: set[str] = set()
    used: set[str] = set()
    for spec in specs:
        name = spec.name
        if not is_plain_name(name):
            raise SpecError("bad_name", f"dimension name {name!r} is not one plain path segment")
        if name.lower() == FACT:
            raise SpecError("reserved_name", f"dimension name {name!r} is reserved for the fact table")
        if name.lower() in seen_names:
            raise SpecError("duplicate_name", f"dimension {name!r} is named twice")
        if not spec.attrs:
            raise SpecError("no_attributes", f"dimension {name!r} has no attributes")
        for a in spec.attrs:
            if a in used or spec.attrs.count(a) > 1:
                raise SpecError("shared_attribute", f"attribute {a!r} belongs to more than one dimension")
        for a in spec.attrs:
            if a not in available:
                raise SpecError("unknown_attribute", f"attribute {a!r} of {name!r} is not a source column")
        remaining = [c for c in available if c not in spec.attrs]
        if spec.key in remaining:
            raise SpecError("key_exists", f"key column {spec.key!r} already exists in the source")
        seen_names.add(name.lower())
        used.update(spec.attrs)
        available = remaining + [spec.key]


def check_specs(specs: Sequence[Dimension], columns: Sequence[str]) -> tuple[bool, str]:
    """``(accepted, reason)`` for a spec list; reason is ``'ok'`` when accepted."""
    try:
        validate_specs(specs, columns)
    except SpecError as err:
        return False, err.reason
    return True, "ok"


def extract_members(df: DataFrame, attrs: Sequence[str]) -> DataFrame:
    """Distinct attribute tuples in spec order; tuples holding NULL are members."""
    return df.select(*[col(a) for a in attrs]).distinct()


def members_hash(df: DataFrame, attrs: Sequence[str]) -> Column:
    """A 64-bit hash of an attribute tuple that tells NULL from every value."""
    return F.xxhash64(*[part for a in attrs for part in (col(a).isNull(), col(a))])


def hashes_tell_apart(dim: DataFrame, attrs: Sequence[str]) -> bool:
    """Whether no two members of ``dim`` have the same hash."""
    same = dim.groupBy(members_hash(dim, attrs).alias("hash")).count().where("count > 1")
    return same.isEmpty()


def attach_key(
    df: DataFrame,
    dim: DataFrame,
    attrs: Sequence[str],
    key: str,
    dim_bytes: int | None = None,
    broadcast_bytes: int = BROADCAST_BYTES,
    by_hash: bool = False,
) -> DataFrame:
    """Swap a dimension's attributes in ``df`` for the member key.

    A null-safe many-to-one join on every attribute; the left outer join keeps
    every row of ``df`` exactly once.  The other columns keep their order and
    the key is appended.  The dimension is broadcast when ``dim_bytes``, its
    size in memory (measured here when not given), is within ``broadcast_bytes``.

    ``by_hash`` joins on a hash of the attributes, so that rows are shuffled without
    them.  That is exact when every row's tuple is a member and :func:`hashes_tell_apart`.
    """
    if by_hash:
        right = dim.select(members_hash(dim, attrs).alias("__stellate_h"), col(key))
        left = df.select(*[col(c) for c in df.columns if c not in attrs], members_hash(df, attrs).alias("__stellate_h"))
        return left.join(right, "__stellate_h", "left").drop("__stellate_h")
    renamed = [f"__stellate_d{i}" for i in range(len(attrs))]
    right = dim.select(*[col(a).alias(r) for a, r in zip(attrs, renamed)], col(key))
    right = if_small(right, dim_bytes, broadcast_bytes)
    cond = reduce(lambda x, y: x & y, [col(a).eqNullSafe(F.col(r)) for a, r in zip(attrs, renamed)])
    joined = df.join(right, cond, "left")
    return joined.select(*[col(c) for c in df.columns if c not in attrs], col(key))
