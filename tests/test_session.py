from pathlib import Path
from types import SimpleNamespace

import pytest

from freightlens.session import (
    run_concurrently,
    create_literal_df,
    get_shared_dir,
    stage,
    staged,
)
from tests.support import collect_dicts


def test_shared_dir_uses_configured_checkpoint_dir():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///scratch"}
    )
    assert [get_shared_dir(session)] == checkpoint_dirs == ["hdfs:///scratch"]


def test_stage_writes_to_shared_dir(spark):
    staged_df = stage(spark.range(5))
    assert sorted(row.id for row in staged_df.collect()) == [0, 1, 2, 3, 4]
    assert all(
        Path(get_shared_dir(spark)).name in file for file in staged_df.inputFiles()
    )


def test_staged_context_manager_deletes_only_its_own_files(spark):
    retained_df = stage(spark.range(2))
    with pytest.raises(InterruptedError), staged(spark.range(3)) as temp_df:
        files = [Path(file.removeprefix("file:")) for file in temp_df.inputFiles()]
        assert temp_df.count() == 3 and all(file.exists() for file in files)
        raise InterruptedError
    assert not any(file.exists() for file in files)
    assert retained_df.count() == 2


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(
        spark, lambda size: spark.range(size).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda size: 1 / size, [1, 0])


def test_literal_df_preserves_edge_case_values(spark):
    rows = [("it's ${env:HOME} \\ \n😀", 0.1), (None, -1e300), ("", None)]
    df = create_literal_df(spark, rows, {"text": "string", "number": "double"})
    assert [tuple(row.values()) for row in collect_dicts(df)] == rows
