"""Ordered (window) work split into time chunks.

A window partitioned by run alone sends a whole run to one task, and a single
run may hold a large share of all rows. These helpers partition by
(keys, time chunk) instead and carry the few rows each chunk needs from
earlier (or later) chunks through a small per-chunk table. The result equals
the plain window over the whole run, whatever the chunk width and however
far apart the rows are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

_CHUNK = "__chunk"

#: Names the run and time chunk of a row, once :func:`deal_by_chunk` has dealt rows out by it.
CHUNK_KEY = "__run_chunk"


def _chunk_of(order: str, chunk_us: int) -> Column:
    us = F.unix_micros(F.col(order))
    return ((us - F.pmod(us, F.lit(int(chunk_us)))) / F.lit(int(chunk_us))).cast("long")


def chunk_id(ts: Column, chunk_seconds: float) -> Column:
    """Number of the time chunk (of ``chunk_seconds``, aligned to the epoch) holding a timestamp."""
    us = F.unix_micros(ts)
    width = F.lit(_chunk_us(chunk_seconds))
    return ((us - F.pmod(us, width)) / width).cast("long")


def chunk_key(chunk: Column) -> Column:
    """One text that names a row's run and time chunk."""
    run = F.col("run_uuid").cast("string")
    # Both floating-point zeros are one id.
    return F.concat_ws(":", F.when(run == "-0.0", "0.0").otherwise(run), chunk.cast("string"))


def deal_by_chunk(df: DataFrame, chunk_seconds: float) -> DataFrame:
    """Deal rows out by run and time chunk, so that pivot, alignment and lags follow without another shuffle.

    One text column names both. A floating-point run id among the keys would make
    Spark shuffle again at each step, as it compares such keys in a normalised form.
    """
    return df.withColumn(CHUNK_KEY, chunk_key(chunk_id(F.col("time"), chunk_seconds))).repartition(CHUNK_KEY)


def dealt_keys(df: DataFrame) -> list:
    """The key that rows are dealt out by, if they are: steps that stay within a chunk group by it too."""
    return [CHUNK_KEY] if CHUNK_KEY in df.columns else []


def _chunk_us(chunk_seconds: float | None) -> int | None:
    if chunk_seconds is None:
        return None
    us = int(round(chunk_seconds * 1_000_000))
    if us <= 0:
        raise ValueError("chunk width must be positive")
    return us


def with_lags(df: DataFrame, keys: list, order: str, cols: list, n: int = 1,
              chunk_seconds: float | None = 60.0) -> DataFrame:
    """Add ``<c>__lag<j>`` (j = 1..n) for ``order`` and every column in ``cols``.

    Equivalent to ``lag(c, j)`` over ``partitionBy(keys).orderBy(order)``.
    ``order`` must be a timestamp that is unique within the keys. With a chunk
    width, the window runs per (keys, chunk); the first ``n`` rows of a chunk
    take their lags from the last ``n`` rows of the keys before that chunk,
    which always lie among the last ``n`` rows of earlier chunks. Rows dealt out by
    :func:`deal_by_chunk` must use its chunk width here, and the run as their only key.
    """
    names = [order] + [c for c in cols if c != order]
    chunk_us = _chunk_us(chunk_seconds)
    if chunk_us is None:
        w = Window.partitionBy(*keys).orderBy(order)
        return df.select("*", *[F.lag(c, j).over(w).alias(f"{c}__lag{j}")
                                for j in range(1, n + 1) for c in names])

    part = dealt_keys(df) or keys + [_CHUNK]
    base = df.withColumn(_CHUNK, _chunk_of(order, chunk_us))
    w = Window.partitionBy(*part).orderBy(order)
    inner = base.select(
        "*",
        F.row_number().over(w).alias("__pos"),
        *[F.lag(c, j).over(w).alias(f"__in_{c}__{j}") for j in range(1, n + 1) for c in names],
        *[F.lead(order, j).over(w).alias(f"__lead{j}") for j in range(1, n + 1)],
    )
    # The last n rows of every chunk: at most n rows per chunk, a small table.
    from_end = F.coalesce(*[F.when(F.col(f"__lead{j}").isNull(), F.lit(j)) for j in range(1, n + 1)])
    tails = inner.select(*keys, _CHUNK, *names, from_end.alias("__from_end")) \
                 .filter(F.col("__from_end").isNotNull())
    wt = Window.partitionBy(*keys).orderBy(order)
    # For the last row of each chunk: itself and the n-1 tail rows before it are the
    # n rows that precede the next non-empty chunk.
    carry_cols = []
    for j in range(1, n + 1):
        for c in names:
            src = F.col(c) if j == 1 else F.lag(c, j - 1).over(wt)
            carry_cols.append(src.alias(f"__cy_{c}__{j}"))
    carry = tails.select(*keys, "__from_end", F.lead(_CHUNK, 1).over(wt).alias(_CHUNK), *carry_cols) \
                 .filter((F.col("__from_end") == 1) & F.col(_CHUNK).isNotNull()) \
                 .drop("__from_end")
    if dealt_keys(df):
        carry = carry.withColumn(CHUNK_KEY, chunk_key(F.col(_CHUNK))).drop(*keys, _CHUNK)
    joined = inner.join(carry, part, "left")
    pos = F.col("__pos")
    out_cols = []
    for j in range(1, n + 1):
        for c in names:
            fallback = None
            for p in range(1, j + 1):
                v = F.col(f"__cy_{c}__{j - p + 1}")
                fallback = F.when(pos == p, v) if fallback is None else fallback.when(pos == p, v)
            out_cols.append(F.when(pos > j, F.col(f"__in_{c}__{j}")).otherwise(fallback)
                            .alias(f"{c}__lag{j}"))
    return joined.select(*df.columns, *out_cols)


def with_neighbors(df: DataFrame, keys: list, order: str, cols: list,
                   chunk_seconds: float | None = 60.0) -> DataFrame:
    """Add ``<c>__prev`` and ``<c>__next``: the nearest earlier and later non-null value of each column.

    Equivalent to ``last(c, ignorenulls)`` over the rows before, and
    ``first(c, ignorenulls)`` over the rows after, within ``keys`` ordered by
    ``order``. With a chunk width, values from other chunks come from a small
    per-chunk table of first and last non-null values.
    """
    chunk_us = _chunk_us(chunk_seconds)
    part = keys if chunk_us is None else keys + [_CHUNK]
    base = df if chunk_us is None else df.withColumn(_CHUNK, _chunk_of(order, chunk_us))
    # Both directions use growing (running) frames, which Spark evaluates in one pass;
    # a frame reaching to the partition end would be re-evaluated for every row.
    before = Window.partitionBy(*part).orderBy(F.col(order).asc()).rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(*part).orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, -1)
    inner = base.select("*",
                        *[F.last(c, ignorenulls=True).over(before).alias(f"__p_{c}") for c in cols],
                        *[F.last(c, ignorenulls=True).over(after).alias(f"__n_{c}") for c in cols])
    if chunk_us is None:
        return inner.select(*df.columns, *[F.col(f"__p_{c}").alias(f"{c}__prev") for c in cols],
                            *[F.col(f"__n_{c}").alias(f"{c}__next") for c in cols])
    ordv = F.col(order)
    summary = base.groupBy(*part).agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), ordv)).alias(f"__last_{c}") for c in cols],
        *[F.min_by(c, F.when(F.col(c).isNotNull(), ordv)).alias(f"__first_{c}") for c in cols],
    )
    wb = Window.partitionBy(*keys).orderBy(F.col(_CHUNK).asc()).rowsBetween(Window.unboundedPreceding, -1)
    wa = Window.partitionBy(*keys).orderBy(F.col(_CHUNK).desc()).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *part,
        *[F.last(f"__last_{c}", ignorenulls=True).over(wb).alias(f"__cp_{c}") for c in cols],
        *[F.last(f"__first_{c}", ignorenulls=True).over(wa).alias(f"__cn_{c}") for c in cols],
    )
    joined = inner.join(carry, part, "left")
    return joined.select(*df.columns,
                         *[F.coalesce(f"__p_{c}", f"__cp_{c}").alias(f"{c}__prev") for c in cols],
                         *[F.coalesce(f"__n_{c}", f"__cn_{c}").alias(f"{c}__next") for c in cols])


def earliest_per_key(df: DataFrame, keys: list, order: str, n: int,
                     chunk_seconds: float | None = 60.0) -> DataFrame:
    """Rows holding the ``n`` earliest ``order`` values of each key (``order`` unique per key), with ``rank``.

    Counting rows per (key, chunk) first keeps only the chunks that can hold
    one of the first ``n`` rows, so the final ranking window never sees more
    than ``n`` plus one chunk of rows per key.
    """
    chunk_us = _chunk_us(chunk_seconds)
    if chunk_us is not None:
        base = df.withColumn(_CHUNK, _chunk_of(order, chunk_us))
        counts = base.groupBy(*keys, _CHUNK).agg(F.count(F.lit(1)).alias("__cnt"))
        wc = Window.partitionBy(*keys).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
        needed = counts.select(*keys, _CHUNK, F.coalesce(F.sum("__cnt").over(wc), F.lit(0)).alias("__before")) \
                       .filter(F.col("__before") < n).drop("__before")
        df = base.join(needed, keys + [_CHUNK], "left_semi").drop(_CHUNK)
    w = Window.partitionBy(*keys).orderBy(order)
    return df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
