"""Corrections keyed by serial number: validation, latest-wins selection and
merge into a report table.

The merge is a pure function of the base rows and the winning correction per
serial number, where the winner is the valid correction with the latest
``delivered_at`` (ties to the larger ``correction_id``).  Because taking that
maximum is associative, corrections can be folded in batch by batch, in any
arrival order, and the result equals a single batch merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stellate.functions.parsing import parse_date
from stellate.functions.text import clean, col, is_blank

# Change kinds, after trimming and case folding.
CHANGES = ("update", "delete", "insert")
# Report fields that an update or insert sets.
CORRECTED_FIELDS = ("observation_date", "province_state", "country_region", "confirmed", "deaths", "recovered")
# A serial number: 1 to 19 decimal digits.
SNO_SHAPE = r"\A\d{1,19}\z"


def change_kind(c: str = "change") -> Column:
    return F.lower(clean(c))


def rejection_reason() -> Column:
    """First rule a correction row breaks, or NULL when it can be applied."""
    kind = change_kind()
    return (
        F.when(is_blank("change"), "no_change")
        .when(~kind.isin(*CHANGES), "unknown_change")
        .when(~F.coalesce(clean("sno").rlike(SNO_SHAPE), F.lit(False)), "bad_sno")
        .when(parse_date(clean("observation_date"), ("M/d/yyyy",)).isNull(), "bad_date")
        .when(kind.isin("update", "insert") & is_blank("confirmed"), "no_counts")
    )


def quarantine(corrections: DataFrame) -> DataFrame:
    """Distinct failing correction rows, raw text kept, with ``reason``."""
    return corrections.distinct().withColumn("reason", rejection_reason()).where(F.col("reason").isNotNull())


def valid_corrections(corrections: DataFrame) -> DataFrame:
    """Distinct applicable corrections with a trimmed ``sno`` and a folded ``change``."""
    ok = corrections.distinct().where(rejection_reason().isNull())
    return ok.select(clean("sno").alias("sno"), change_kind().alias("change"), "delivered_at", "correction_id",
                     *[col(c) for c in CORRECTED_FIELDS])


def winner_struct() -> Column:
    """Ordering key first (delivered_at, correction_id), then the payload."""
    return F.struct(F.col("delivered_at"), F.col("correction_id"), F.col("change"),
                    *[col(c) for c in CORRECTED_FIELDS])


def latest_per_sno(valid: DataFrame) -> DataFrame:
    """One row per serial number: its winning correction, flattened."""
    win = valid.groupBy("sno").agg(F.max(winner_struct()).alias("w"))
    return win.select("sno", *[F.col(f"w.{c}").alias(c) for c in
                               ("delivered_at", "correction_id", "change", *CORRECTED_FIELDS)])


def fold_winners(previous: DataFrame | None, valid: DataFrame) -> DataFrame:
    """Winners after adding ``valid`` corrections to an earlier winners table."""
    batch = valid.select("sno", "delivered_at", "correction_id", "change", *CORRECTED_FIELDS)
    if previous is not None:
        batch = previous.select(*batch.columns).unionByName(batch)
    return latest_per_sno(batch)


def apply_winners(base: DataFrame, winners: DataFrame, fields: Sequence[str] = CORRECTED_FIELDS) -> DataFrame:
    """Merge winners into report rows (one per serial number).

    Deletes remove the serial; updates and inserts set ``fields`` to the
    correction's text, adding the row when the serial is absent.  ``corrected``
    tells whether a correction set the values.
    """
    reports = base.select("sno", *[col(c) for c in fields]).dropDuplicates(["sno"])
    w = winners.select("sno", "change", *[col(c).alias(f"new_{c}") for c in fields])
    joined = reports.join(w, "sno", "full_outer").where(F.coalesce(F.col("change"), F.lit("")) != "delete")
    setting = F.col("change").isin("update", "insert")
    return joined.select(
        "sno",
        *[F.when(setting, F.col(f"new_{c}")).otherwise(col(c)).alias(c) for c in fields],
        F.coalesce(setting, F.lit(False)).alias("corrected"),
    )
