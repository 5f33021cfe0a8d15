"""Several facts that share their dimensions, stored as one warehouse.

Every dimension holds the distinct members of all sources, ranked together, so a
key means the same in every fact and the facts can be compared by key alone.  The
root has the layout of a single star; its manifest names all facts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from stellate.operators.build import finish_root, refuse_input_root, store_members
from stellate.operators.dimensions import (
    Dimension,
    SpecError,
    attach_key,
    extract_members,
    is_plain_name,
    validate_specs,
)
from stellate.sources import storage
from stellate.sources.sizes import BROADCAST_BYTES
from stellate.sources.warehouse import BUILDING_MARKER, Warehouse


def shared_members(sources: Sequence[DataFrame], dim: Dimension) -> DataFrame:
    """The distinct members of ``dim`` over all sources, which are reduced before they meet."""
    return reduce(DataFrame.unionByName, [extract_members(df, dim.attrs) for df in sources]).distinct()


def build_constellation(sources: Mapping[str, DataFrame], dimensions: Sequence[Dimension], root: str,
                        keys: str = "dense", broadcast_bytes: int = BROADCAST_BYTES) -> Warehouse:
    """Store one fact per source, named as in ``sources``, and each dimension once.

    Every source has all attribute columns of ``dimensions``, in the same types;
    its other columns go into its fact, where the keys replace the attributes.
    Every source row gives one fact row.  The root is refused by readers until
    all tables are complete, and a stopped build is finished by running it again.
    """
    root = root.rstrip("/")
    if not sources:
        raise ValueError("a warehouse needs at least one source")
    names = [d.name for d in dimensions]
    for name, df in sources.items():
        validate_specs(dimensions, df.columns)
        if name in names or not is_plain_name(name):
            raise SpecError("bad_name", f"fact name {name!r} is taken or is not one plain path segment")
    if any(d.key in e.attrs for d in dimensions for e in dimensions):
        raise SpecError("unknown_attribute", "shared dimensions cannot refer to each other")
    spark = next(iter(sources.values())).sparkSession
    for df in sources.values():
        refuse_input_root(spark, df, root)
    storage.write_text(spark, f"{root}/{BUILDING_MARKER}", "building\n")
    sizes = {d.name: store_members(shared_members(list(sources.values()), d), d, root, keys) for d in dimensions}
    for name, rows in sources.items():
        for dim in dimensions:
            rows = attach_key(rows, spark.read.parquet(f"{root}/{dim.name}"), dim.attrs, dim.key, sizes[dim.name],
                              broadcast_bytes)
        rows.write.mode("overwrite").parquet(f"{root}/{name}")
    finish_root(spark, root, dimensions, keys, facts=list(sources), sizes=sizes)
    return Warehouse.load(spark, root)
