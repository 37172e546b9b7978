from pathlib import Path

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import functions as F

from freightlens.sources.files import HadoopDirectory
from freightlens.sources.models import ModelRegistry
from freightlens.sources.tables import JobStep
from freightlens.sources.warehouse import Warehouse


@pytest.fixture
def table(warehouse):
    return warehouse.table("gold", "numbers")


def ids(df):
    return sorted(row.id for row in df.collect())


def test_reading_missing_table_raises_file_not_found(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError, match="numbers"):
        table.read()


def test_replacing_table_from_itself_preserves_reader_snapshots(spark, table):
    snapshot_df = table.replace(spark.range(3)).read()
    table.replace(table.read().withColumn("id", F.col("id") + 10))
    assert (ids(snapshot_df), ids(table.read())) == ([0, 1, 2], [10, 11, 12])


def test_interrupted_write_leaves_table_unchanged(spark, table, stop_before):
    table.replace(spark.range(3))
    with stop_before("numbers", version=2):
        table.append(spark.range(3, 5))
    assert ids(table.read()) == [0, 1, 2]
    assert ids(table.append(spark.range(3, 5)).read()) == [0, 1, 2, 3, 4]


def test_append_is_idempotent_per_job_step(spark, table):
    for job, step in [("one", 0), ("one", 0), ("one", 1), ("two", 0), ("one", 0)]:
        table.append(spark.range(step, step + 1), JobStep(job, step))
    assert ids(table.read()) == [0, 0, 1]


def test_compaction_preserves_rows_and_job_steps_and_supersedes_old_paths(
    spark, warehouse, table
):
    for step in range(3):
        table.append(spark.range(step, step + 1), JobStep("feed", step))
    old_paths = table.locations(table.current())
    assert warehouse.superseded() == []
    table.compact()
    assert ids(table.read()) == [0, 1, 2]
    assert table.includes(JobStep("feed", 2))
    assert warehouse.superseded() == old_paths
    assert all(Path(path).exists() for path in old_paths)


def test_current_returns_latest_version(warehouse):
    export = warehouse.export("notes")
    for version in range(1, 20):
        export.publish(lambda _: None)
        assert export.current().number == version


def test_concurrent_write_conflict_fails_the_later_commit(spark, table):
    with pytest.raises(FileExistsError):
        table.publish(lambda _: table.replace(spark.range(1)).current().notes)
    assert ids(table.read()) == [0]


def test_text_files_round_trip_unicode(spark, tmp_path):
    directory = HadoopDirectory(spark, str(tmp_path / "new"))
    assert directory.names() == []
    directory.add_text("note.txt", "Größe\n📦")
    assert (directory.names(), directory.read_text("note.txt")) == (
        ["note.txt"],
        "Größe\n📦",
    )


def test_view_reflects_latest_version_with_special_characters_in_root_path(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "the team's files"))
    for num_rows in (1, 2):
        warehouse.table("serving", "numbers").replace(
            spark.range(num_rows), notes=lambda: {"comment": "It's small."}
        )
        assert (
            spark.table(warehouse.expose_table("serving", "numbers")).count()
            == num_rows
        )
    assert spark.catalog.getTable("serving.numbers").description == "It's small."


def test_registry_versions_models_and_supports_alias_rollback(spark, warehouse):
    registry = ModelRegistry(warehouse, "answer")
    assert (registry.latest(), registry.resolve("champion")) == (None, None)
    for version in (1, 2):
        model = PipelineModel(
            [SQLTransformer(statement=f"SELECT {version} AS answer FROM __THIS__")]
        )
        registry.point(
            "champion",
            registry.register(model, {"number": version}, f"report {version}"),
        )
    registry.point("champion", 1)
    assert (
        registry.load(registry.resolve("champion"))
        .transform(spark.range(1))
        .first()
        .answer
        == 1
    )
    assert (registry.latest(), registry.notes(2), registry.report(2)) == (
        2,
        {"number": 2},
        "report 2",
    )
    with pytest.raises(ValueError, match="no version 3"):
        registry.point("champion", 3)
