"""Exact copies against plain grouping, and the documents against reference SQL."""

from collections import defaultdict

import duckdb
import pytest

from cellmetry.llm import copies


def slow_groups(rows):
    groups = defaultdict(list)
    for i, text in rows:
        key = (text or "").encode()
        for c in b"\t\n\v\f\r":
            key = key.replace(bytes([c]), b" ")
        while b"  " in key:
            key = key.replace(b"  ", b" ")
        groups[key].append(i)
    out = []
    for ids in groups.values():
        first = min(ids, key=lambda i: (i is None, i or 0))
        out += [(i, first, len(ids)) for i in ids]
    return sorted(out, key=str), len(groups)


@pytest.mark.parametrize("max_slots", [64, copies.MAX_SLOTS])
def test_groups_equal_plain_grouping(spark, max_slots):
    texts = ["a b", "a  b", "a\t\nb", "a b ", " a b", "A b", None, "", " ", "\n\n", "a b", "x" * 100_000, "x" * 100_000]
    rows = [(3 * i % 31, t) for i, t in enumerate(texts)] + [(50, "a b"), (50, "a b"), (None, "alone"), (None, "a b"), (60, "alone")]
    rows += [(100 + i, f"text {i}") for i in range(300)] + [(1000 + i, "hot") for i in range(200)]
    frame = spark.createDataFrame([(i, t, 7, "x") for i, t in rows], "doc_id long, text string, slot int, digest string")
    got = copies.exact_copies(frame.repartition(5), max_slots=max_slots).collect()
    expected, groups = slow_groups(rows)
    assert sorted(((r.doc_id, r.keep_id, r.group_size) for r in got), key=str) == expected
    kept = [r for r in got if r.kept]
    assert len(kept) == groups == len({r.text_hash for r in kept}) and all(r.doc_id == r.keep_id for r in kept)


def test_empty_table(spark):
    assert copies.exact_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_documents_match_reference_sql(spark, small_dir):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{small_dir}/documents.parquet')")
    got = copies.exact_copy_groups(spark, small_dir)
    expected = con.execute(copies.EXACT_COPY_GROUPS_SQL)
    assert got.columns == [c[0] for c in expected.description]
    assert sorted(map(tuple, got.collect())) == sorted(expected.fetchall())


def test_no_python_in_the_plan(spark, small_dir):
    plan = copies.exact_copy_groups(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
