"""Versions of published run statistics."""

from cellmetry.operators.history import read_versions, record_versions

COLUMNS = "run_uuid string, total_runtime_seconds long, total_distance_robot_1 double"


def test_only_changes_become_versions(spark, scratch):
    def record(delivery, *rows):
        record_versions(spark.createDataFrame(rows, COLUMNS), delivery, f"{scratch}/versions")

    def versions():
        schema = spark.createDataFrame([], COLUMNS).schema
        return sorted(tuple(r) for r in read_versions(spark, f"{scratch}/versions", schema).collect())

    assert versions() == []
    record(1, ("a", 5, 10.0), ("b", 7, None), ("c", 1, 3.0))
    first = versions()
    assert first == [("a", 1, 1, True, 5, 10.0), ("b", 1, 1, True, 7, None), ("c", 1, 1, True, 1, 3.0)]
    record(2, ("a", 5, 10.0 + 1e-12), ("b", 7, 2.0), ("c", 1, 3.0), ("d", 9, 0.0))
    second = versions()
    assert second == [first[0], ("b", 1, 1, False, 7, None), ("b", 2, 2, True, 7, 2.0), first[2], ("d", 1, 2, True, 9, 0.0)]
    # A delivery again, by its own number or another, with what is published by then.
    for again in (1, 2, 3):
        record(again, ("a", 5, 10.0), ("b", 7, 2.0), ("c", 1, 3.0), ("d", 9, 0.0))
        assert versions() == second
    record(4, ("a", 6, 10.0), ("b", 7, None), ("c", 1, 3.0), ("d", 9, 0.0))
    assert [r for r in versions() if r[3]] == [("a", 2, 4, True, 6, 10.0), ("b", 3, 4, True, 7, None), first[2], second[4]]
