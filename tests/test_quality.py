import pytest
from pyspark.sql import functions as F

from cellmetry.operators import quality
from cellmetry.spec import RAW_SCHEMA

T0 = "2030-06-18T00:00:00.001Z"


def rows(n, **override):
    base = dict(time=T0, value=1000.0, field="x", robot_id=1, run_uuid=1.0e18, sensor_type="encoder")
    out = []
    for i in range(n):
        r = dict(base)
        for k, v in override.items():
            if i < len(v):
                r[k] = v[i]
        out.append(tuple(r[c] for c in RAW_SCHEMA.names))
    return out


def frame(spark, data):
    return spark.createDataFrame(data, RAW_SCHEMA)


def test_null_gate_threshold(spark):
    ok = frame(spark, rows(10, value=[None]))
    assert quality.clean_readings(ok).count() == 9
    bad = frame(spark, rows(10, value=[None, None]))
    with pytest.raises(quality.QualityGateError):
        quality.clean_readings(bad)
    assert spark.range(1).count() == 1


def test_nan_is_dropped_not_gated(spark):
    df = frame(spark, rows(10, value=[float("nan"), float("nan")]))
    assert quality.clean_readings(df).count() == 8


def test_empty_input_passes(spark):
    out = quality.clean_readings(frame(spark, []))
    assert out.count() == 0
    assert out.columns == ["time", "value", "field", "robot_id", "run_uuid", "sensor_type", "time_is_valid",
                           "is_valid_range"]


def test_schema_mismatch_raises(spark):
    df = frame(spark, rows(3)).withColumn("extra", F.lit(1))
    with pytest.raises(ValueError):
        quality.clean_readings(df)
    with pytest.raises(ValueError):
        quality.clean_readings(frame(spark, rows(3)).select("value", "time", "field", "robot_id", "run_uuid",
                                                            "sensor_type"))


def test_range_bounds_inclusive(spark):
    df = frame(spark, rows(4, value=[500.0, 3500.0, 3500.01, 1000.0], field=["x", "x", "x", "w"]))
    flags = [r.is_valid_range for r in quality.flag_readings(df).collect()]
    assert flags == [True, True, False, False]


def test_domain_rows_survive_unless_repaired(spark):
    data = rows(20, robot_id=[3])
    assert quality.clean_readings(frame(spark, data)).count() == 20
    assert quality.clean_readings(frame(spark, data), repair=True).count() == 19


def test_repair_fills_sensor_and_time(spark):
    df = frame(spark, rows(20, sensor_type=[None], field=["fx"], value=[-10.0], time=["", "junk"]))
    out = quality.clean_readings(df, repair=True).collect()
    assert len(out) == 20
    assert out[0].sensor_type == "load_cell"
    assert sum(not r.time_is_valid for r in out) == 2
    assert quality.clean_readings(df).count() == 18


def test_gate_report_never_raises(spark):
    df = frame(spark, rows(10, value=[None] * 5))
    rep = {(r["check"], r["column"]): r for r in quality.gate_report(quality.flag_readings(df)).collect()}
    assert len(rep) == 8
    assert rep[("null", "value")].n_bad == 5 and rep[("null", "value")].passed is False
    assert rep[("domain", "field")].n_rows == 5


def test_schema_report_rows(spark):
    rep = quality.schema_report(quality.cast_readings(frame(spark, rows(1)))).collect()
    assert [r.ok for r in rep] == [True] * 6
    assert [r.actual_type for r in rep] == ["string", "double", "string", "int", "string", "string"]


def test_quarantine_reasons_partition_rows(spark):
    data = rows(8, value=[None, float("nan"), 1000.0, 1000.0, 1000.0, 1000.0, 99999.0],
                field=["x", "x", None], run_uuid=[1e18, 1e18, 1e18, None], time=[T0, T0, T0, T0, "bad"],
                sensor_type=[None, "encoder", "encoder", "encoder", "encoder", None])
    df = frame(spark, data)
    reasons = [r.reason for r in quality.with_reject_reason(df).collect()]
    assert reasons == ["null_value", "nan_value", "null_field", "null_run", "bad_time", "null_sensor",
                       "out_of_range", None]
