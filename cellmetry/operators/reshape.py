"""Long-to-wide pivot, time-bin alignment and gap filling of wide channels."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cellmetry.functions import floor_to_bin
from cellmetry.operators.sequence import dealt_keys, with_neighbors
from cellmetry.sources.readers import with_bin_width
from cellmetry.spec import DEFAULT_SPEC, TelemetrySpec


#: The columns of clean readings that the wide table is made from.
PIVOTED_COLUMNS = ("time", "run_uuid", "field", "robot_id", "value")


def sparse_wide(clean: DataFrame, spec: TelemetrySpec = DEFAULT_SPEC) -> DataFrame:
    """One row per (time, run), one column per declared channel holding the smallest reading.

    Written as conditional aggregates over declared channels, so the set of
    columns never depends on the data and the plan has one exchange with a
    map-side partial aggregate. Readings of undeclared robots still create
    their (time, run) row.
    """
    aggs = [F.min(F.when((F.col("field") == f) & (F.col("robot_id") == r), F.col("value"))).alias(ch)
            for ch, f, r in spec.channel_parts()]
    return clean.groupBy("time", "run_uuid", *dealt_keys(clean)).agg(*aggs)


def align_bins(sparse: DataFrame, spec: TelemetrySpec = DEFAULT_SPEC, widths: DataFrame | None = None,
               complete_only: bool = True) -> DataFrame:
    """Floor sparse rows to bins and take, per channel, the earliest non-null value in the bin.

    Each channel is chosen separately: the value of the earliest sparse row of
    the (bin, run) where that channel is not null. The ordering key is nulled
    out for null values, so ``min_by`` never picks a null. With
    ``complete_only`` only bins with every channel present are kept. ``widths``
    (run_uuid, bin_width_ms) overrides the default width per run.
    """
    chans = list(spec.channels)
    df = with_bin_width(sparse, widths, spec.bin_width_ms) if widths is not None \
        else sparse.withColumn("bin_width_ms", F.lit(int(spec.bin_width_ms)))
    df = df.withColumn("__bin", floor_to_bin(F.col("time"), F.col("bin_width_ms")))
    aggs = [F.min_by(c, F.when(F.col(c).isNotNull(), F.col("time"))).alias(c) for c in chans]
    out = df.groupBy(F.col("__bin").alias("time"), "run_uuid", *dealt_keys(df)).agg(*aggs)
    if complete_only:
        out = out.dropna(subset=chans)
    return out


def fill_neighbor_mean(sparse: DataFrame, spec: TelemetrySpec = DEFAULT_SPEC,
                       chunk_seconds: float | None = None) -> DataFrame:
    """Fill a null channel value with the mean of the nearest earlier and later values of its run.

    A value stays null when either side has none. Uses two growing frames per
    (run, chunk) instead of an unbounded-following frame over the whole table.
    """
    chans = list(spec.channels)
    cs = spec.chunk_seconds if chunk_seconds is None else chunk_seconds
    nb = with_neighbors(sparse.select("time", "run_uuid", *chans), ["run_uuid"], "time", chans, cs)
    return nb.select("time", "run_uuid",
                     *[F.coalesce(F.col(c), (F.col(f"{c}__prev") + F.col(f"{c}__next")) / 2).alias(c)
                       for c in chans])
