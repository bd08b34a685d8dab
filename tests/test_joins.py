"""Size-checked broadcasts and all pairs of dimensions."""

from __future__ import annotations

from millwright.operators.joins import broadcast_if_small, pairs_of_dimensions


def _plan(df) -> str:
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(extended=True)
    return out.getvalue()


def test_broadcast_only_under_the_bound(spark):
    small = spark.range(10)
    big = spark.range(1000)
    assert "broadcast" in _plan(broadcast_if_small(small, max_rows=100)).lower()
    assert "broadcast" not in _plan(broadcast_if_small(big, max_rows=100)).lower()


def test_all_pairs_of_any_size(spark):
    left, right = spark.range(3), spark.range(50_000).withColumnRenamed("id", "other")
    assert pairs_of_dimensions(left, right).count() == 150_000
