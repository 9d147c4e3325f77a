"""Version folders: new ones never collide, the newest one is found, nothing is overwritten."""

from __future__ import annotations

from keyfeed.workspace import latest_version, new_version


def test_newest_version_wins(spark, scratch):
    base = f"{scratch}/table"
    assert latest_version(spark, base) is None
    first, second = new_version(base), new_version(base)
    assert first != second and first < second
    spark.createDataFrame([(1,)], "x int").write.parquet(first)
    spark.createDataFrame([(2,)], "x int").write.parquet(second)
    assert latest_version(spark, base) == second
    assert spark.read.parquet(first).first()[0] == 1
