"""Config-driven star jobs: source, filter, typing, dimensions, drop list, root."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from stellate.operators.build import StarBuild, refuse_input_root
from stellate.operators.dimensions import Dimension
from stellate.operators.inference import apply_types, type_plan
from stellate.operators.passes import SourcePasses
from stellate.sources import storage
from stellate.sources.ingest import drop_columns, parse_drop_list, read_source
from stellate.sources.warehouse import Warehouse


@dataclass(frozen=True)
class StarJob:
    """Everything a star build needs, so a build can be run from a config file.

    ``format_source`` turns type inference on (the default) or off; ``layouts``
    adds date layouts per column and ``overrides`` forces column types.
    ``stage`` ("auto", "always" or "never") writes the typed rows once as
    Parquet before the build: text formats cannot prune columns, so without it
    every dimension pass and the fact pass would re-read and re-parse every
    byte.  "auto" stages text sources (CSV, JSON) built into two or more
    dimensions.
    """

    source: str
    root: str
    dimensions: tuple[Dimension, ...]
    format: str = "parquet"
    filter: str | None = None
    drop: tuple[str, ...] = ()
    options: Mapping[str, str] = field(default_factory=dict)
    format_source: bool = True
    inference: str = "all"
    fractional: str = "double"
    layouts: Mapping[str, Sequence[str]] = field(default_factory=dict)
    overrides: Mapping[str, str] = field(default_factory=dict)
    keys: str = "dense"
    nulls: str = "keep"
    partition_by: tuple[str, ...] = ()
    stage: str = "auto"

    @classmethod
    def from_dict(cls, conf: Mapping) -> "StarJob":
        """Job from a plain mapping, e.g. parsed JSON.

        Dimensions are ``[{"name": ..., "attrs": [...]}, ...]``; the drop list
        may be a comma-separated string or a list.
        """
        conf = dict(conf)
        dims = tuple(Dimension(d["name"], d["attrs"]) for d in conf.pop("dimensions"))
        drop = conf.pop("drop", ())
        if isinstance(drop, str):
            drop = tuple(x.strip() for x in drop.split(",") if x.strip())
        return cls(dimensions=dims, drop=tuple(drop), **{k: (tuple(v) if k == "partition_by" else v)
                                                        for k, v in conf.items()})

    @classmethod
    def from_json(cls, text: str) -> "StarJob":
        return cls.from_dict(json.loads(text))

    def read(self, spark: SparkSession, passes: SourcePasses | None = None, untyped: Sequence[str] = ()) -> DataFrame:
        """The filtered source, typed unless formatting is off; ``passes`` counts the profile of its types.

        Columns in ``untyped`` stay as they are, which spares profiling them.
        """
        raw = read_source(spark, self.source, self.format, self.filter, self.options)
        if not self.format_source:
            return raw
        types = dict(layouts=self.layouts, overrides=self.overrides)
        profiled = drop_columns(passes.watch(raw) if passes else raw, untyped)
        plan = type_plan(profiled, inference=self.inference, **types)
        return apply_types(raw, plan, fractional=self.fractional, fits=self.inference == "all", **types)

    def unused(self) -> list[str]:
        """Dropped columns that no table of the star takes a value from."""
        used = {a for d in self.dimensions for a in d.attrs} | set(self.partition_by)
        return [c for c in parse_drop_list(self.drop) if c not in used]

    def staged(self) -> bool:
        if self.stage not in ("auto", "always", "never"):
            raise ValueError("stage must be 'auto', 'always' or 'never'")
        if self.stage == "auto":
            return self.format in ("csv", "json", "text") and len(self.dimensions) >= 2
        return self.stage == "always"

    def builder(self, spark: SparkSession, passes: SourcePasses | None = None, **extra) -> StarBuild:
        """The build, ready to run.  ``passes`` counts all reads of the source, unless it is staged."""
        if passes is not None and self.staged():
            raise ValueError("passes are counted over a source that is not staged")
        build = lambda source, **more: StarBuild(
            source, self.dimensions, self.root, drop=self.drop, nulls=self.nulls, keys=self.keys,
            partition_by=self.partition_by or None, source_paths=[self.source], passes=passes, **extra, **more)
        # Derived columns may be computed from any column.
        source = self.read(spark, passes, () if extra.get("derive") else self.unused())
        direct = build(source)  # rejects bad specs before anything is written
        if not self.staged():
            return direct
        refuse_input_root(spark, source, self.root, [self.source])
        staged, path = storage.stage(source, "staged_source")
        return build(staged, cleanup=[path])


def run_star_job(spark: SparkSession, job: StarJob | Mapping) -> Warehouse:
    """Run a star job end to end and return the stored, reloaded warehouse."""
    if not isinstance(job, StarJob):
        job = StarJob.from_dict(job)
    return job.builder(spark).run()
