"""Session helpers: the shared work root and cluster settings."""

from __future__ import annotations

import pyarrow as pa

from contrail.session import cluster_settings, new_work_dir, shared_root, short_batches


def test_work_dirs_are_new_and_under_the_checkpoint_root(spark):
    root = shared_root(spark)
    assert root == spark.sparkContext.getCheckpointDir()
    a, b = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert a != b and a.startswith(root.rstrip("/") + "/job-") and b.startswith(root.rstrip("/") + "/job-")


def test_cluster_settings_scale_with_slots():
    small, large = cluster_settings(2, 4), cluster_settings(1000, 8)
    assert int(large["spark.sql.shuffle.partitions"]) > int(small["spark.sql.shuffle.partitions"])
    assert large["spark.sql.adaptive.enabled"] == "true"
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_short_batches_hold_for_their_jobs_only(spark):
    def longest(rows: int) -> int:
        def sizes(batches):
            for batch in batches:
                yield pa.RecordBatch.from_pydict({"n": [batch.num_rows]})

        return spark.range(0, rows, 1, 1).mapInArrow(sizes, "n long").agg({"n": "max"}).first()[0]

    usual = longest(3000)
    with short_batches(spark, 500):
        assert longest(3000) == 500
        with short_batches(spark, 2000):
            assert longest(3000) == 500
    assert longest(3000) == usual > 500
