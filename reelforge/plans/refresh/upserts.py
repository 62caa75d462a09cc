"""An upsert that keeps the latest row per key, regardless of arrival order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelforge.operators.dedup import keep_last
from reelforge.sinks.commits import KeyedTable


def upsert_latest(
    path: str,
    starting: DataFrame,
    delivered: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Upsert `delivered` into the table at `path`, initialized from `starting`; return its rows.

    Keeps the last row per key when sorted by `order`. The final `order` column is a delivery
    sequence number that `starting` lacks, so delivered rows take precedence on ties. The `action`
    column shows whether a key was 'inserted', 'replaced' or 'kept' since the initial load.
    """
    delivered = delivered.withColumn("was_at_start", F.lit(False))
    starting = starting.withColumn("was_at_start", F.lit(True))
    table = KeyedTable.started(path, starting, keys, delivered)
    table.merge(
        delivered,
        lambda df: keep_last(df, keys, order, was_at_start=F.max("was_at_start")),
    )
    action = (
        F.when(~F.col("was_at_start"), "inserted")
        .when(F.col(order[-1]).isNotNull(), "replaced")
        .otherwise("kept")
    )
    return table.read().withColumn("action", action).drop("was_at_start")
