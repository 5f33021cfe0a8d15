"""Tables stored so that a few members are found without reading the rest.

Rows lie in the order of the columns that are mostly asked for, in small pages
whose smallest and largest values let a reader skip them.  Columns that do not
follow this order, such as serial numbers, get Bloom filters: a block of rows
that cannot hold a value is skipped as well.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame

from stellate.functions.text import col

#: Rows in a page, the smallest part that a reader can skip.
PAGE_ROWS = 2000
#: Bytes in a block of rows, which has one Bloom filter for each column.
BLOCK_BYTES = 32 * 1024 * 1024
#: More conditions than this are not passed to the scan; such a lookup reads the whole table.
MOST_CONDITIONS = 512


def write_for_lookup(rows: DataFrame, path: str, order: list[str], members: list[str] = (),
                     block_bytes: int = BLOCK_BYTES, page_rows: int = PAGE_ROWS) -> DataFrame:
    """Store ``rows`` by ``order``, with Bloom filters on ``members``; returns the stored table.

    Files cover ranges of all ``order`` columns together, so a frequent first
    value is spread over several of them.
    """
    keys = [col(c) for c in order]
    options = {"parquet.block.size": block_bytes, "parquet.page.row.count.limit": page_rows,
               "parquet.bloom.filter.adaptive.enabled": True}
    for c in members:
        options |= {f"parquet.bloom.filter.enabled#{c}": True, f"parquet.enable.dictionary#{c}": False}
    rows.repartitionByRange(*keys).sortWithinPartitions(*keys).write.options(**options).mode("overwrite").parquet(path)
    return rows.sparkSession.read.parquet(path)


def any_of(stored: DataFrame, conditions: list[Column]) -> DataFrame:
    """Rows of ``stored`` for which one of ``conditions`` holds, or all rows when there are too many of them.

    The caller joins or filters the result exactly, so this only decides how much is read.
    """
    if not conditions:
        return stored.limit(0)
    if len(conditions) > MOST_CONDITIONS:
        return stored
    while len(conditions) > 1:  # a balanced tree, which the optimizer walks without deep recursion
        conditions = [reduce(or_, conditions[i:i + 2]) for i in range(0, len(conditions), 2)]
    return stored.where(conditions[0])


def _scanned(node) -> int:
    """Rows that the scans of an executed plan handed on."""
    kind = node.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return _scanned(node.executedPlan())
    if kind.endswith("QueryStageExec"):
        return _scanned(node.plan())
    if kind == "FileSourceScanExec":
        return node.metrics().apply("numOutputRows").value()
    children = node.children()
    return sum(_scanned(children.apply(i)) for i in range(children.size()))


def rows_read(found: DataFrame) -> int:
    """Stored rows that have to be read to find ``found``: what its scans did not skip.

    Counts the rows of ``found``, for which only the columns of its conditions are read.
    """
    counted = found.groupBy().count()
    counted.collect()
    return _scanned(counted._jdf.queryExecution().executedPlan())
