"""Session helpers: checkpoint folder, workspaces, recommended settings."""

from types import SimpleNamespace

import pytest

from tidemark.session import checkpoint_root, cut_lineage, new_workspace, recommended_conf


def test_checkpoint_root_and_workspaces(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir()
    a, b = new_workspace(spark, "x"), new_workspace(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_cut_lineage_keeps_rows(spark):
    df = spark.range(10).withColumnRenamed("id", "n")
    cut = cut_lineage(df.filter("n % 2 = 0"))
    assert sorted(r.n for r in cut.collect()) == [0, 2, 4, 6, 8]


def test_recommended_conf_is_applied_by_name():
    conf = recommended_conf(400)
    assert conf["spark.sql.shuffle.partitions"] == "400"
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert conf["spark.sql.session.timeZone"] == "UTC"


def test_a_cluster_needs_a_shared_folder():
    # A made-up session of a cluster whose warehouse is a local folder.
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None, getConf=lambda: {})
    conf = {"spark.sql.warehouse.dir": "file:/home/me/spark-warehouse"}
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(sparkContext=context, conf=conf))
