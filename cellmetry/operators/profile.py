"""Profiling of raw readings: shape, missing values, domains, distributions, time validity and cadence.

All of these are distributed aggregates that return small DataFrames; nothing
is sorted globally. Mean gaps between sorted times telescope to
(latest - earliest) / (count - 1), so they need no sort at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from cellmetry.functions import parse_time, utc_date
from cellmetry.functions.ids import render_run_id_frame
from cellmetry.operators.sequence import earliest_per_key, with_lags
from cellmetry.sources.readers import broadcast_if_small
from cellmetry.spec import DEFAULT_SPEC, TelemetrySpec

RAW_COLUMNS = ("time", "value", "field", "robot_id", "run_uuid", "sensor_type")


def with_parsed_time(raw: DataFrame) -> DataFrame:
    """Raw rows plus ``parsed`` (the instant, or null when the time text is not valid)."""
    return raw.withColumn("parsed", parse_time(F.col("time")))


def _clean_value() -> F.Column:
    return F.when(~F.isnan("value"), F.col("value"))


def profile_shape(raw: DataFrame) -> DataFrame:
    return raw.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(raw.columns)).cast("int").alias("n_columns"))


def profile_nulls(raw: DataFrame) -> DataFrame:
    """Null count per column (NaN counts as null for value), in one aggregate."""
    aggs = [F.count(F.lit(1)).alias("__n")]
    for c in raw.columns:
        missing = F.col(c).isNull()
        if dict(raw.dtypes)[c] in ("double", "float"):
            missing = missing | F.isnan(c)
        aggs.append(F.count_if(missing).alias(c))
    wide = raw.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("n_null")) for c in raw.columns])
    return wide.select(F.explode(rows).alias("r"), "__n").select(
        "r.column", "r.n_null", F.col("__n").alias("n_rows"),
        F.when(F.col("__n") > 0, F.col("r.n_null") / F.col("__n")).alias("null_share"))


def profile_distinct(raw: DataFrame) -> DataFrame:
    """Distinct values (null included) of field, robot_id, run_uuid and sensor_type, with counts.

    One scan: every row is unpivoted into its four (column, value) pairs and a
    single aggregate counts them; run ids are grouped as doubles and rendered
    once per distinct id afterwards.
    """
    def pair(column, text, id_):
        return F.struct(F.lit(column).alias("column"), text.alias("text"), id_.alias("id"))

    no_text, no_id = F.lit(None).cast("string"), F.lit(None).cast("double")
    pairs = F.array(pair("field", F.col("field"), no_id),
                    pair("robot_id", F.col("robot_id").cast("string"), no_id),
                    pair("run_uuid", no_text, F.col("run_uuid")),
                    pair("sensor_type", F.col("sensor_type"), no_id))
    counts = raw.select(F.explode(pairs).alias("p")).groupBy("p.column", "p.text", "p.id") \
                .agg(F.count(F.lit(1)).alias("n"))
    staged = render_run_id_frame(counts.withColumn("id_text", F.col("id")), "id_text")
    return staged.select("column", F.coalesce("text", "id_text").alias("value"), "n")


def value_stats(raw: DataFrame, by: list) -> DataFrame:
    """Count, mean, sample deviation, min and max of non-null, non-NaN values per group (null keys dropped)."""
    v = _clean_value()
    keyed = raw.filter(F.expr(" AND ".join(f"{k} IS NOT NULL" for k in by)))
    return keyed.groupBy(*by).agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("stddev"),
        F.min(v).alias("min_value"), F.max(v).alias("max_value"))


def value_outliers(raw: DataFrame, by: list, k: float = 3.0) -> DataFrame:
    """Raw rows strictly outside mean +/- k standard deviations of their group.

    The per-group statistics (one row per group) are broadcast after a size
    check, so the raw rows are filtered in place without a shuffle.
    """
    stats = value_stats(raw, by).select(*by, "mean", "stddev").filter(F.col("stddev").isNotNull())
    v = F.col("value")
    out = raw.filter(v.isNotNull() & ~F.isnan(v)).join(broadcast_if_small(stats), by, "inner")
    return out.filter((v < F.col("mean") - k * F.col("stddev")) | (v > F.col("mean") + k * F.col("stddev"))) \
              .select(*RAW_COLUMNS)


def invalid_time_count(raw: DataFrame) -> DataFrame:
    p = parse_time(F.col("time"))
    return raw.agg(
        F.count_if(p.isNull()).alias("n_invalid"),
        F.count_if(p.isNotNull() & ~F.col("time").contains(".")).alias("n_whole_second"),
        F.count(F.lit(1)).alias("n_rows"))


def invalid_time_lengths(raw: DataFrame) -> DataFrame:
    bad = raw.filter(F.col("time").isNotNull() & parse_time(F.col("time")).isNull())
    return bad.groupBy(F.char_length("time").cast("int").alias("length")).agg(F.count(F.lit(1)).alias("n"))


def date_range(raw: DataFrame) -> DataFrame:
    p = with_parsed_time(raw).filter(F.col("parsed").isNotNull())
    d = utc_date(F.col("parsed"))
    return p.agg(F.min(d).alias("first_date"), F.max(d).alias("last_date"),
                 F.count_distinct(d).alias("n_dates"))


def normalize_run_ids(raw: DataFrame) -> DataFrame:
    """Each distinct raw run id with its digit text; rendering runs once per distinct id."""
    g = raw.groupBy("run_uuid").agg(F.count(F.lit(1)).alias("n_readings"))
    return render_run_id_frame(g.withColumn("run_uuid_text", F.col("run_uuid")), "run_uuid_text") \
        .select("run_uuid", "run_uuid_text", "n_readings")


def parse_times(raw: DataFrame) -> DataFrame:
    """Each distinct time text with its parsed instant and validity; parsing runs once per text."""
    g = raw.groupBy(F.col("time").alias("time_text")).agg(F.count(F.lit(1)).alias("n_readings"))
    p = parse_time(F.col("time_text"))
    return g.select("time_text", p.alias("parsed"), p.isNotNull().alias("time_is_valid"), "n_readings")


def mean_row_gap(raw: DataFrame) -> DataFrame:
    us = F.unix_micros(F.col("parsed"))
    p = with_parsed_time(raw).filter(F.col("parsed").isNotNull())
    agg = p.agg(F.count(F.lit(1)).alias("n_rows"), F.min(us).alias("lo"), F.max(us).alias("hi"))
    gap = F.when(F.col("n_rows") >= 2, (F.col("hi") - F.col("lo")) / (F.col("n_rows") - 1) / F.lit(1e6))
    return agg.select("n_rows", gap.alias("mean_gap_seconds"), (gap * 1000).alias("mean_gap_ms"))


def _n_distinct(c: F.Column) -> F.Column:
    """Number of distinct non-null values of a small group, without a copy of each row per counted column.

    Sets tell -0.0 from 0.0, so floating-point columns come with 0.0 added.
    """
    return F.size(F.collect_set(c)).cast("long")


def distinct_per_time(raw: DataFrame, by_run: bool = False) -> DataFrame:
    """Distinct values of the other raw columns per parsed time (or per run and time)."""
    p = with_parsed_time(raw).filter(F.col("parsed").isNotNull())
    keys = [F.col("parsed").alias("time")]
    counts = [_n_distinct(_clean_value() + 0.0).alias("n_value"),
              _n_distinct(F.col("field")).alias("n_field"),
              _n_distinct(F.col("robot_id")).alias("n_robot_id")]
    if by_run:
        p = p.filter(F.col("run_uuid").isNotNull())
        keys = [F.col("run_uuid"), F.col("parsed").alias("time")]
    else:
        counts.append(_n_distinct(F.col("run_uuid") + 0.0).alias("n_run_uuid"))
    counts.append(_n_distinct(F.col("sensor_type")).alias("n_sensor_type"))
    out = p.groupBy(*keys).agg(*counts)
    return render_run_id_frame(out) if by_run else out


def distinct_time_gaps(raw: DataFrame, chunk_seconds: float | None = 60.0) -> DataFrame:
    """Mean and sample deviation of gaps between consecutive distinct times of all runs together."""
    times = with_parsed_time(raw).filter(F.col("parsed").isNotNull()).select(F.col("parsed").alias("t")).distinct()
    lagged = with_lags(times, [], "t", [], n=1, chunk_seconds=chunk_seconds)
    gap = (F.unix_micros("t") - F.unix_micros("t__lag1")) / F.lit(1e6)
    return lagged.agg(F.count(F.lit(1)).alias("n_times"), F.avg(gap).alias("mean_gap_seconds"),
                      F.stddev_samp(gap).alias("stddev_gap_seconds"))


def run_sampling_gap(raw: DataFrame) -> DataFrame:
    p = with_parsed_time(raw).filter(F.col("parsed").isNotNull() & F.col("run_uuid").isNotNull())
    us = F.unix_micros("parsed")
    g = p.groupBy("run_uuid").agg(F.count_distinct(us).alias("n_times"), F.min(us).alias("lo"),
                                  F.max(us).alias("hi"))
    return render_run_id_frame(g).select("run_uuid", "n_times",
                    F.when(F.col("n_times") > 1, (F.col("hi") - F.col("lo")) / (F.col("n_times") - 1)
                           / F.lit(1e6)).alias("mean_gap_seconds"))


def run_coverage(raw: DataFrame) -> DataFrame:
    """Distinct fields and robots of each run, sorted; nulls never listed."""
    g = raw.filter(F.col("run_uuid").isNotNull()).groupBy("run_uuid").agg(
        F.array_sort(F.collect_set("field")).alias("fields"),
        F.array_sort(F.collect_set("robot_id")).alias("robots"))
    return render_run_id_frame(g).select("run_uuid", "fields", "robots")


def channel_values(raw: DataFrame, field: str = "z", robot: int = 2) -> DataFrame:
    """Distinct values of one channel per run with their counts; a stuck channel has one row."""
    p = raw.filter((F.col("field") == field) & (F.col("robot_id") == robot) & F.col("run_uuid").isNotNull()
                   & F.col("value").isNotNull() & ~F.isnan("value"))
    g = p.groupBy("run_uuid", "value").agg(F.count(F.lit(1)).alias("n"))
    return render_run_id_frame(g).select("run_uuid", "value", "n")


def sample_rows(df: DataFrame, predicate, order_by: list, n: int = 5) -> DataFrame:
    """The first ``n`` rows matching ``predicate`` in a fixed order, ranked 1..n.

    A per-partition top-k followed by a merge of at most ``n`` rows per
    partition; the full input is never sorted.
    """
    top = df.filter(predicate).orderBy(*order_by).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order_by)).cast("int").alias("rank"), *df.columns)


def invalid_time_samples(raw: DataFrame, n: int = 5) -> DataFrame:
    """First ``n`` raw rows with an unusable time in a fixed total order (time text, then the other columns)."""
    order = [F.col(c).asc_nulls_first() for c in RAW_COLUMNS]
    return sample_rows(raw.select(*RAW_COLUMNS), parse_time(F.col("time")).isNull(), order, n)


def run_preview(raw: DataFrame, n: int = 50, spec: TelemetrySpec = DEFAULT_SPEC,
                chunk_seconds: float | None = 60.0) -> DataFrame:
    """The ``n`` earliest times of every run as a time-by-field table, robots merged (smallest value)."""
    p = with_parsed_time(raw).filter(
        F.col("parsed").isNotNull() & F.col("run_uuid").isNotNull() & F.col("value").isNotNull()
        & ~F.isnan("value") & F.col("field").isin(*spec.fields))
    wide = p.groupBy("run_uuid", F.col("parsed").alias("time")).agg(
        *[F.min(F.when(F.col("field") == f, F.col("value"))).alias(f) for f in spec.fields])
    first = earliest_per_key(wide, ["run_uuid"], "time", n, chunk_seconds)
    return render_run_id_frame(first).select("run_uuid", "time", *spec.fields)
