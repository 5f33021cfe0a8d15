"""Turn a flat file or DataFrame into a star schema with Spark.

The package filters a raw source, infers column types from whole columns,
extracts de-duplicated dimension tables with repeatable surrogate keys,
writes them with their fact table as Parquet and loads the result back for
queries and key lookups.  Everything runs as DataFrame jobs, so the same code
works on a laptop and on a large cluster.
"""

from stellate.operators.dimensions import Dimension, SpecError, validate_specs
from stellate.operators.inference import auto_format, infer_types
from stellate.operators.build import build_star
from stellate.sources.ingest import drop_columns, read_source
from stellate.sources.warehouse import Warehouse

__all__ = [
    "Dimension",
    "SpecError",
    "Warehouse",
    "auto_format",
    "build_star",
    "drop_columns",
    "infer_types",
    "read_source",
    "validate_specs",
]
