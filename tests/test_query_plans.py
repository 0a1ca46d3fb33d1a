"""Test the physical plan properties that keep jobs efficient and safe at scale."""

import re
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest

from quotesieve import session
from quotesieve.plans import cells, market
from tests.support.sessions import settings


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(job, mode="formatted"):
        result_df = job(spark, sample_dir)
        capsys.readouterr()
        result_df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def large_input(monkeypatch):
    """Skip the initial repartition, as for an input that already has enough splits."""
    monkeypatch.setattr("quotesieve.plans.inputs.spread", lambda df: df)


@pytest.mark.parametrize(
    "job", [cells.first_valid_row, cells.field_group_join, market.top_movers]
)
def test_each_shuffle_has_partial_window_group_limit(plan_of, job):
    plan = plan_of(job, "simple")
    assert (
        len(re.findall("WindowGroupLimit .* Partial", plan))
        == plan.count("Exchange hashpartitioning")
        > 0
    )


@pytest.mark.parametrize("job", [cells.clean_numbers])
def test_codegen_methods_stay_below_jit_size_limit(spark, plan_of, job):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(job, "codegen"))
    assert 0 < max(map(int, method_sizes)) < 8000


def test_cluster_requires_shared_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(
        sparkContext=sc, conf={"spark.sql.warehouse.dir": "file:/on/one/machine"}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.materialized(SimpleNamespace(sparkSession=cluster_session))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.new_output_path(cluster_session, "work")
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:/shared"
    assert session.new_output_path(cluster_session, "work").startswith("hdfs:/shared/")


def test_concurrent_staging_preserves_session_config(spark):
    conf_before = spark.conf.getAll
    with ThreadPoolExecutor(4) as pool:
        assert list(
            pool.map(
                lambda n: session.stage_as_parquet(spark.range(n)).count(), range(8)
            )
        ) == list(range(8))
    assert {value for _, value in spark.conf.getAll.items() - conf_before.items()} <= {
        "false"
    }


def test_output_path_uses_work_dir_instead_of_checkpoint_dir(spark, tmp_path):
    assert session.stage_as_parquet(spark.range(3)).count() == 3
    checkpoint_root = spark.sparkContext.getCheckpointDir().rpartition("/")[0]
    assert not session.new_output_path(spark, "work").startswith(checkpoint_root)
    with settings(spark, {session.WORK_DIR: str(tmp_path)}):
        assert session.new_output_path(spark, "work").startswith(
            f"{tmp_path}/results/work-"
        )
