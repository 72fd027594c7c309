"""Validation and cleaning of raw long-format readings.

The cleaning job casts the raw columns, checks the schema, parses times,
flags values outside per-field bounds, evaluates all quality gates in one
aggregate pass, and keeps complete in-range readings. Inside the pipeline the
run id stays the raw double (cheap to hash and join); it is rendered to its
digit text only where a result is returned (``render=True``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T

from cellmetry.functions import parse_time, render_run_id
from cellmetry.functions.ids import render_run_id_frame
from cellmetry.sources.readers import bounds_from_table
from cellmetry.sources.sinks import shared_dir, stage_table
from cellmetry.spec import CAST_SCHEMA, CLEAN_COLUMNS, DEFAULT_SPEC, RAW_SCHEMA, TelemetrySpec


class QualityGateError(ValueError):
    """Raised when the share of bad readings of a gate exceeds its threshold."""


# ---------------------------------------------------------------- casts and schema

def cast_readings(raw: DataFrame, render: bool = True) -> DataFrame:
    """Cast raw columns to the types the cleaning expects: text, double, text, int, run id, text.

    Columns keep their input order and any extra column passes through
    unchanged, so the schema check sees the input's real shape.
    """
    casts = {
        "time": F.col("time").cast("string"),
        "value": F.col("value").cast("double"),
        "field": F.col("field").cast("string"),
        "robot_id": F.col("robot_id").try_cast("int"),
        "run_uuid": render_run_id(F.col("run_uuid")) if render else F.col("run_uuid"),
        "sensor_type": F.col("sensor_type").cast("string"),
    }
    return raw.select(*[casts[c].alias(c) if c in casts else F.col(c) for c in raw.columns])


def cast_schema(schema: T.StructType) -> T.StructType:
    """The schema after the casts of :func:`cast_readings`; a column of another kind than expected keeps its type."""
    readable = {c.name: T.StringType if isinstance(c.dataType, T.StringType) else T.NumericType for c in RAW_SCHEMA}
    target = {c.name: c.dataType for c in CAST_SCHEMA}
    return T.StructType([T.StructField(c.name, target[c.name] if isinstance(c.dataType, readable.get(c.name, ()))
                                       else c.dataType) for c in schema])


def schema_report_rows(schema: T.StructType, expected: T.StructType = CAST_SCHEMA) -> list:
    """Compare a schema with the expected one by position: names and types, not nullability."""
    rows = []
    n = max(len(expected.fields), len(schema.fields))
    for i in range(n):
        e = expected.fields[i] if i < len(expected.fields) else None
        a = schema.fields[i] if i < len(schema.fields) else None
        ok = (e is not None and a is not None and e.name == a.name
              and e.dataType.simpleString() == a.dataType.simpleString())
        rows.append((i + 1, e.name if e else None, e.dataType.simpleString() if e else None,
                     a.name if a else None, a.dataType.simpleString() if a else None, ok))
    return rows


SCHEMA_REPORT_SCHEMA = ("position int, column string, expected_type string, actual_name string, "
                        "actual_type string, ok boolean")


def schema_report(df: DataFrame, expected: T.StructType = CAST_SCHEMA) -> DataFrame:
    """One row per expected position (and per extra column) with expected and actual name and type."""
    return df.sparkSession.createDataFrame(schema_report_rows(df.schema, expected), SCHEMA_REPORT_SCHEMA)


def raw_schema_report(raw: DataFrame) -> DataFrame:
    """The report for raw readings, as their columns are after the casts."""
    return raw.sparkSession.createDataFrame(schema_report_rows(cast_schema(raw.schema)), SCHEMA_REPORT_SCHEMA)


def check_schema(schema: T.StructType, expected: T.StructType = CAST_SCHEMA) -> None:
    """Raise ``ValueError`` unless names, order and types match the expected schema."""
    bad = [r for r in schema_report_rows(schema, expected) if not r[5]]
    if bad:
        raise ValueError(f"schema mismatch at positions {[r[0] for r in bad]}: {bad}")


# ---------------------------------------------------------------- flags

def range_flag(value: Column, field: Column, bounds: dict) -> Column:
    """True when the value lies within its field's inclusive bounds; unknown field or null gives false."""
    expr = None
    for f, (lo, hi) in bounds.items():
        cond = value.between(F.lit(float(lo)), F.lit(float(hi)))
        expr = F.when(field == f, cond) if expr is None else expr.when(field == f, cond)
    return F.coalesce(expr if expr is not None else F.lit(False), F.lit(False))


def infer_sensor_type(field: Column, spec: TelemetrySpec = DEFAULT_SPEC) -> Column:
    """Sensor that reports a field (exact text), null for anything else."""
    expr = None
    for f, s in spec.sensor_of_field.items():
        expr = F.when(field == f, F.lit(s)) if expr is None else expr.when(field == f, F.lit(s))
    return expr


def _default_time(spec: TelemetrySpec) -> Column:
    return parse_time(F.lit(spec.default_time))


def flag_readings(raw: DataFrame, spec: TelemetrySpec = DEFAULT_SPEC, bounds: dict | None = None,
                  repair: bool = False) -> DataFrame:
    """Cast, parse and flag raw readings, one output row per raw row.

    Adds ``time_is_valid``, ``is_valid_range``, ``complete`` (no null, no NaN,
    usable time) and ``in_domain`` (robot, field and sensor in the allowed
    lists). The run id stays the raw double. With ``repair``, a null sensor type
    is inferred from the field and an unusable time takes the default time.
    """
    bounds = bounds or spec.bounds
    df = cast_readings(raw, render=False)
    parsed = parse_time(F.col("time"))
    sensor = F.col("sensor_type")
    if repair:
        sensor = F.coalesce(sensor, infer_sensor_type(F.col("field"), spec))
        time = F.coalesce(parsed, _default_time(spec))
    else:
        time = parsed
    df = df.select(
        time.alias("time"), "value", "field", "robot_id", "run_uuid", sensor.alias("sensor_type"),
        parsed.isNotNull().alias("time_is_valid"),
    )
    complete = (F.col("time").isNotNull() & F.col("value").isNotNull() & ~F.isnan("value")
                & F.col("field").isNotNull() & F.col("robot_id").isNotNull()
                & F.col("run_uuid").isNotNull() & ~F.isnan("run_uuid") & F.col("sensor_type").isNotNull())
    in_domain = (F.col("robot_id").isin(*spec.robots) & F.col("field").isin(*spec.fields)
                 & F.col("sensor_type").isin(*spec.sensors))
    return df.select(
        "*",
        range_flag(F.col("value"), F.col("field"), bounds).alias("is_valid_range"),
        complete.alias("complete"),
        F.coalesce(in_domain, F.lit(False)).alias("in_domain"),
    )


# ---------------------------------------------------------------- gates

GATE_ORDER = (
    ("null", "value"), ("null", "field"), ("null", "robot_id"), ("null", "run_uuid"),
    ("domain", "robot_id"), ("domain", "field"), ("domain", "sensor_type"), ("range", "value"),
)

GATE_REPORT_SCHEMA = "check string, column string, n_bad bigint, n_rows bigint, bad_ratio double, passed boolean"


def gate_counts(flagged: DataFrame, spec: TelemetrySpec = DEFAULT_SPEC, repair: bool = False,
                by: tuple = ()) -> DataFrame:
    """All gate counts in one aggregate, for each value of the columns ``by``: a single pass with map-side partial aggregation.

    With ``repair`` the range gate judges only the rows inside the allowed lists, as cleaning drops the others.
    """
    c = F.col("complete")
    ranged = c & F.col("in_domain") if repair else c
    return flagged.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_all"),
        F.count_if(F.col("value").isNull()).alias("null_value"),
        F.count_if(F.col("field").isNull()).alias("null_field"),
        F.count_if(F.col("robot_id").isNull()).alias("null_robot_id"),
        F.count_if(F.col("run_uuid").isNull()).alias("null_run_uuid"),
        F.count_if(c).alias("n_complete"),
        F.count_if(c & ~F.col("robot_id").isin(*spec.robots)).alias("domain_robot_id"),
        F.count_if(c & ~F.col("field").isin(*spec.fields)).alias("domain_field"),
        F.count_if(c & ~F.col("sensor_type").isin(*spec.sensors)).alias("domain_sensor_type"),
        F.count_if(ranged).alias("n_ranged"),
        F.count_if(ranged & ~F.col("is_valid_range")).alias("range_value"),
    )


def gate_report_from_counts(counts: DataFrame, threshold: float) -> DataFrame:
    """Unpivot the one-row gate counts into the eight-row report."""
    parts = []
    for i, (check, column) in enumerate(GATE_ORDER):
        bad = f"{check}_{'robot_id' if column == 'robot_id' else column}"
        denom = {"null": "n_all", "domain": "n_complete", "range": "n_ranged"}[check]
        parts.append(F.struct(F.lit(i).alias("i"), F.lit(check).alias("check"),
                              F.lit(column).alias("column"),
                              F.col(bad).cast("long").alias("n_bad"),
                              F.col(denom).cast("long").alias("n_rows")))
    rep = counts.select(F.explode(F.array(*parts)).alias("g")).select("g.*")
    ratio = F.when(F.col("n_rows") > 0, F.col("n_bad") / F.col("n_rows"))
    return rep.select(
        "i", "check", "column", "n_bad", "n_rows", ratio.alias("bad_ratio"),
        (ratio.isNull() | (ratio <= F.lit(float(threshold)))).alias("passed"),
    )


def gate_report(flagged: DataFrame, spec: TelemetrySpec = DEFAULT_SPEC, repair: bool = False) -> DataFrame:
    """Eight gate rows (check, column, n_bad, n_rows, bad_ratio, passed); never raises."""
    return gate_report_from_counts(gate_counts(flagged, spec, repair), spec.gate_threshold) \
        .orderBy("i").drop("i")


def enforce_gates(report_rows: list) -> None:
    """Raise on the first failing gate in the order null, domain, range."""
    for r in report_rows:
        if not r["passed"]:
            raise QualityGateError(
                f"quality gate {r['check']}({r['column']}) failed: {r['n_bad']} of {r['n_rows']} "
                f"rows bad ({r['bad_ratio']:.4f})")


def check_gates(flagged: DataFrame, spec: TelemetrySpec = DEFAULT_SPEC, repair: bool = False) -> DataFrame:
    """Enforce every gate, and return the gate counts of each run.

    The counts are taken per run and written to the shared checkpoint folder, so that
    the same pass over the readings also finds all run ids, for :func:`render_ids`.
    """
    by_run = stage_table(gate_counts(flagged, spec, repair, by=("run_uuid",)), shared_dir(flagged.sparkSession, "gates"))
    total = by_run.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in by_run.columns if c != "run_uuid"])
    enforce_gates(gate_report_from_counts(total, spec.gate_threshold).orderBy("i").collect())
    return by_run


# ---------------------------------------------------------------- cleaning

def clean_flagged(flagged: DataFrame, repair: bool = False) -> DataFrame:
    """Keep complete, in-range rows (and, with repair, only in-domain rows)."""
    keep = F.col("complete") & F.col("is_valid_range")
    if repair:
        return flagged.filter(keep & F.col("in_domain")).select(*CLEAN_COLUMNS)
    # Both flags hold for every row kept; as literals they need no second look at time and value.
    true = F.lit(True)
    return flagged.filter(keep).withColumns({"time_is_valid": true, "is_valid_range": true}).select(*CLEAN_COLUMNS)


def render_ids(df: DataFrame, column: str = "run_uuid", ids: DataFrame | None = None,
               max_lookup_ids: int = 500_000) -> DataFrame:
    """Replace a raw double run id column by its digit text, keeping column order.

    With ``ids`` (a DataFrame whose ``column`` holds every id that can occur,
    typically the result of :func:`check_gates`), each distinct id is rendered once
    and attached by a broadcast join, which is far cheaper per row than the
    rendering expression. The distinct ids are counted first; above
    ``max_lookup_ids`` the per-row expression is used instead.
    """
    if ids is None:
        return render_run_id_frame(df, column)
    distinct = ids.select(F.col(column).alias("__id_key")).filter(F.col("__id_key").isNotNull()).distinct()
    if distinct.limit(max_lookup_ids + 1).count() > max_lookup_ids:
        return render_run_id_frame(df, column)
    lookup = render_run_id_frame(distinct.withColumn("__id_text", F.col("__id_key")), "__id_text")
    joined = df.join(F.broadcast(lookup), df[column] == lookup["__id_key"], "left")
    return joined.select(*[F.col("__id_text").alias(c) if c == column else df[c] for c in df.columns])


def clean_with_runs(raw: DataFrame, bounds: DataFrame | None = None, spec: TelemetrySpec = DEFAULT_SPEC,
                    repair: bool = False) -> tuple[DataFrame, DataFrame]:
    """Clean readings with the raw double run id, and a table of all run ids, after the schema check and the gates."""
    check_schema(cast_schema(raw.schema))
    flagged = flag_readings(raw, spec, bounds_from_table(bounds, spec.bounds), repair)
    runs = check_gates(flagged, spec, repair)
    return clean_flagged(flagged, repair), runs


def clean_readings(raw: DataFrame, bounds: DataFrame | None = None, spec: TelemetrySpec = DEFAULT_SPEC,
                   repair: bool = False, enforce: bool = True, render: bool = True) -> DataFrame:
    """Validate and clean raw readings.

    Runs the schema check, then every quality gate in one aggregate job, and
    raises :class:`QualityGateError` on the first failing gate (null, domain,
    range). Returns the lazily evaluated clean rows; repeated rows stay
    repeated. ``render=False`` keeps the raw double run id for further
    pipeline steps.
    """
    if enforce:
        out, runs = clean_with_runs(raw, bounds, spec, repair)
        return render_ids(out, ids=runs) if render else out
    check_schema(cast_schema(raw.schema))
    out = clean_flagged(flag_readings(raw, spec, bounds_from_table(bounds, spec.bounds), repair), repair)
    return render_ids(out) if render else out


# ---------------------------------------------------------------- quarantine

REJECT_REASONS = ("null_value", "nan_value", "null_field", "null_robot", "null_run", "bad_time",
                  "null_sensor", "out_of_range")


def with_reject_reason(raw: DataFrame, bounds: DataFrame | None = None,
                       spec: TelemetrySpec = DEFAULT_SPEC) -> DataFrame:
    """Raw rows (six raw columns unchanged) with the ``reason`` cleaning drops them for, or null."""
    b = bounds_from_table(bounds, spec.bounds)
    raw6 = raw.select("time", "value", "field", "robot_id", "run_uuid", "sensor_type")
    parsed = parse_time(F.col("time"))
    c = F.col
    reason = (F.when(c("value").isNull(), "null_value")
              .when(F.isnan("value"), "nan_value")
              .when(c("field").isNull(), "null_field")
              .when(c("robot_id").try_cast("int").isNull(), "null_robot")
              .when(c("run_uuid").isNull() | F.isnan("run_uuid"), "null_run")
              .when(parsed.isNull(), "bad_time")
              .when(c("sensor_type").isNull(), "null_sensor")
              .when(~range_flag(c("value"), c("field"), b), "out_of_range"))
    return raw6.withColumn("reason", reason)


def quarantine(raw: DataFrame, bounds: DataFrame | None = None, spec: TelemetrySpec = DEFAULT_SPEC) -> DataFrame:
    """Raw rows the cleaning drops, unchanged, with the first rule they break."""
    return with_reject_reason(raw, bounds, spec).filter(F.col("reason").isNotNull())
