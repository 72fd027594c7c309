import datetime as dt
from decimal import Decimal

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from cellmetry.functions import floor_to_bin, parse_time, render_run_id
from cellmetry.functions.ids import render_run_id_frame
from cellmetry.plans import common


def id_digits(d: float) -> str:
    """Digits of a non-negative integral float id (Python's repr is shortest)."""
    if d < 2 ** 63:
        unit = 100 if d >= 2 ** 61 else 10 if d >= 2 ** 58 else 1
        return str((int(d) + unit // 2) // unit * unit)
    mant, exp = repr(d).split("e") if "e" in repr(d) else (f"{Decimal(repr(d)):e}").split("e")
    whole, _, frac = mant.partition(".")
    return whole + frac + "0" * (int(exp) - len(frac))


def test_render_known_ids(spark):
    df = spark.createDataFrame([(1.2405186538561671e19,), (7.5822930809914696e18,), (None,), (123.0,), (1e18,)],
                               "d double")
    got = [r[0] for r in df.select(render_run_id(F.col("d"))).collect()]
    assert got == ["12405186538561671000", "7582293080991469600", None, "123", "1000000000000000000"]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=1, max_value=10**20), min_size=200, max_size=400))
def test_render_matches_exact_integers(spark, ints):
    vals = [float(i) for i in ints]
    rows = spark.createDataFrame([(v,) for v in vals], "d double").select(
        "d", render_run_id(F.col("d")).alias("t")).collect()
    for r in rows:
        assert r.t == id_digits(r.d), r.d
    texts = {r.t for r in rows}
    assert len(texts) == len({r.d for r in rows})


@settings(max_examples=5, deadline=None)
@given(st.lists(st.floats() | st.floats(min_value=2.0**50, max_value=1e26), min_size=300, max_size=500))
def test_frame_renders_ids_like_the_expression(spark, floats):
    odd = [None, 0.0, -0.0, 0.49999999999999994, 2.5, -1.5, 2.0**52 - 0.5, 2.0**58, 2.0**61, 2.0**63, -2.0**64, 1e19, 1e22, 1e23, 9.999999999999999e22, 3.8e25, 1.5e300]
    df = spark.createDataFrame([(v,) for v in odd + floats], "run_uuid double")
    want = [r[0] for r in df.select(render_run_id(F.col("run_uuid"))).collect()]
    assert [r[0] for r in render_run_id_frame(df).collect()] == want


def test_rendered_readings_run_compiled(spark, small_dir):
    """Java interprets methods of over 8000 bytes, so what Spark generates for a row must stay below."""
    rendered = common.clean_internal(spark, small_dir, enforce=False).transform(render_run_id_frame)
    debug = getattr(getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package$"), "MODULE$")
    stages = debug.codegenStringSeq(rendered._jdf.queryExecution().executedPlan())
    assert stages.size() > 0
    assert all(stages.apply(i)._3().maxMethodCodeSize() < 8000 for i in range(stages.size()))


def test_parse_time_shapes(spark):
    cases = {
        "2030-06-18T10:15:01Z": dt.datetime(2030, 6, 18, 10, 15, 1),
        "2030-06-18T10:15:01.5Z": dt.datetime(2030, 6, 18, 10, 15, 1, 500000),
        "2030-06-18T10:15:01.042Z": dt.datetime(2030, 6, 18, 10, 15, 1, 42000),
        "2030-06-18T10:15:01.123456Z": None,
        "2030-06-18 10:15:01Z": None,
        "2030-06-18T10:15:01+02:00": None,
        "2030-06-18t10:15:01z": None,
        " 2030-06-18T10:15:01Z": None,
        "2030-06-18T10:15:01Z\n": None,
        "2030-02-30T10:15:01Z": None,
        "": None,
        "junk": None,
        "x" * 5000: None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "s string")
    got = {r.s: r.p for r in df.select("s", parse_time(F.col("s")).alias("p")).collect()}
    for k, v in cases.items():
        assert got[k] == v, k
    assert got[None] is None


def test_parse_time_ignores_session_zone(spark):
    df = spark.createDataFrame([("2030-06-18T10:15:01.250Z",)], "s string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        us = df.select(F.unix_micros(parse_time(F.col("s")))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert us == int(dt.datetime(2030, 6, 18, 10, 15, 1, 250000, tzinfo=dt.timezone.utc).timestamp() * 1e6)


def test_floor_to_bin(spark):
    base = dt.datetime(2030, 6, 18, 0, 0, 0)
    df = spark.createDataFrame([(base + dt.timedelta(milliseconds=m),) for m in (9, 10, 19)], "t timestamp")
    got = [r[0] for r in df.select(floor_to_bin(F.col("t"), 10)).collect()]
    assert got == [base, base + dt.timedelta(milliseconds=10), base + dt.timedelta(milliseconds=10)]
    again = df.select(floor_to_bin(floor_to_bin(F.col("t"), 10), 10)).collect()
    assert [r[0] for r in again] == got


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=2**63, max_value=10**20), min_size=300, max_size=500))
def test_exact_digits_above_long_range(spark, ints):
    from cellmetry.functions.ids import exact_digits
    vals = [float(i) for i in ints] + [float(999999999 * 4294967296 + 4294967295)]
    rows = spark.createDataFrame([(v,) for v in vals], "d double").select(
        "d", exact_digits(F.col("d")).alias("e")).collect()
    assert all(r.e == str(int(r.d)) for r in rows)
