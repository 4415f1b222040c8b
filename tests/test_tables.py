"""Tests for writable tables and the workspace."""

from pathlib import Path
from unittest.mock import Mock, patch
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from pricemill.operators.staging import ScratchSpace, materialize
from pricemill.sources import folders
from pricemill.sources.tables import MissingTableError, Table
from pricemill.sources.workspace import Workspace
from tests.builders import names
from tests.support import list_data_files, get_physical_plan, settings, values


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), "id bigint")


def test_read_returns_latest_replacement_and_subsequent_appends(spark, table):
    table.append(spark.range(0, 2))
    table.replace(spark.range(2, 4))
    assert values(table.append(spark.range(4, 5)), "id") == [4]
    assert values(table.read(), "id") == [2, 3, 4]


def test_replace_can_read_from_same_table(spark, table):
    original_df = table.replace(spark.range(3))
    table.replace(table.read().selectExpr("id * 2 AS id"))
    assert values(table.read(), "id") == [0, 2, 4]
    assert values(original_df, "id") == [0, 1, 2]


def test_failed_write_preserves_existing_data(spark, table):
    table.replace(spark.range(2))
    failing_df = spark.range(100).selectExpr(
        "IF(id = 99, raise_error('lost'), id) AS id"
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df, tag="again")
    assert values(table.read(), "id") == [0, 1]
    table.replace(spark.range(1), tag="again")
    assert values(table.read(), "id") == [0]


def test_tagged_write_is_idempotent(spark, table):
    for _ in range(2):
        table.append(spark.range(2), tag="batch-0")
    assert values(table.read(), "id") == [0, 1]


def test_tags_are_not_matched_as_suffixes_or_patterns(spark, table):
    tags = ["old-batch-1", "batch-1", "batch-(1)+"]
    for id_, tag in enumerate(tags * 2):
        table.append(spark.range(id_, id_ + 1), tag)
    assert values(table.read(), "id") == [0, 1, 2]
    assert table.find("batch-?") is None


def test_latest_version_is_readable_as_parquet_after_failed_append(spark, table):
    table.replace(spark.range(1))
    table.replace(spark.range(1, 2), "first")
    table.append(spark.range(2, 3))
    with patch.object(folders, "rename", side_effect=OSError), pytest.raises(OSError):
        table.append(spark.range(3, 4), "second")
    assert (table.version(), table.find("second")) == (2, None)
    assert values(spark.read.parquet(f"{table.path}/version=00000002"), "id") == [1, 2]


def test_known_keys_reflect_every_write_and_are_not_shuffled(spark, site):
    table = site.land(drug_names=names("a", "a", None)).workspace.table("drug_names")
    key_index = site.workspace.known_keys(table, "names", ["drug_name"])
    candidates_df = spark.sql(
        "SELECT 0L AS line_no, explode(array('a', 'b', 'c', NULL)) AS drug_name"
    )

    def get_new_names():
        return values(key_index.new_among(candidates_df), "drug_name")

    assert get_new_names() == ["b", "c"]
    initial_key_files = list_data_files(site.out_dir / "keys")
    table.append(candidates_df.where("drug_name = 'b'"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert get_new_names() == ["c"]
        candidates_plan, _, index_plan = get_physical_plan(
            key_index.new_among(candidates_df)
        ).rpartition("+- Sort")
    assert "Exchange" in candidates_plan
    assert "Bucketed: true" in index_plan and "Exchange" not in index_plan
    assert len(list_data_files(site.out_dir / "keys") - initial_key_files) == 1

    site.land(drug_names=names("c"))
    assert get_new_names() == []
    table.replace(candidates_df.where("drug_name = 'c'"))
    assert get_new_names() == [None, "a", "b"]
    assert not spark.catalog.listTables()


def test_partitioned_appends_read_as_one_table(spark, tmp_path):
    table = Table(
        spark, str(tmp_path / "table"), "part string, id bigint", partition_by=["part"]
    )
    for row_count in (0, 1, 2):
        table.append(spark.range(row_count).selectExpr("concat('0', id) AS part", "id"))
    assert values(table.read()) == [("00", 0), ("00", 0), ("01", 1)]


def test_missing_table_raises_unless_read_or_empty_is_used(site):
    with pytest.raises(
        MissingTableError, match=r"drug_names is missing.*drug_names\.parquet"
    ):
        site.workspace.read("drug_names")
    empty_df = site.workspace.read_or_empty("drug_names")
    assert (empty_df.columns, empty_df.count()) == (["line_no", "drug_name"], 0)


def test_writes_overlay_landed_table_without_modifying_it(spark, site):
    table = site.land(drug_names=names("a")).workspace.table("drug_names")
    appended_df = table.append(spark.sql("SELECT 20L AS line_no, 'b' AS drug_name"))
    assert values(site.table("drug_names"), "drug_name") == ["a", "b"]
    table.replace(appended_df)
    assert values(site.table("drug_names"), "drug_name") == ["b"]
    assert values(Workspace(spark, site.data_dir).read("drug_names"), "drug_name") == [
        "a"
    ]


def test_output_defaults_to_unique_directory_in_shared_folder(spark):
    first_dir, second_dir = (Workspace(spark, "unused").out_dir for _ in range(2))
    assert first_dir != second_dir
    assert first_dir.startswith(folders.shared_folder(spark))


def make_session_without_shared_storage(master, warehouse):
    session = Mock()
    session.conf = {"spark.sql.warehouse.dir": warehouse}
    context = session.sparkContext
    context.master = master
    context.getCheckpointDir.return_value = None
    return session


def test_cluster_does_not_fall_back_to_local_directory():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        folders.shared_folder(
            make_session_without_shared_storage("yarn", "file:/work/warehouse")
        )


@pytest.mark.parametrize(
    ("master", "warehouse"),
    [("local[2]", "file:/work/warehouse"), ("yarn", "hdfs:/warehouse")],
)
def test_shared_folder_falls_back_to_warehouse_without_checkpoint_dir(
    master, warehouse
):
    session = make_session_without_shared_storage(master, warehouse)
    assert folders.shared_folder(session) == f"{warehouse}/checkpoints"
    session.sparkContext.setCheckpointDir.assert_not_called()


def test_scratch_data_is_deleted_on_replacement_or_context_exit(spark):
    def get_data_dir(df):
        return Path(urlparse(df.inputFiles()[0]).path).parent

    persistent_df = materialize(spark.range(2))
    with ScratchSpace() as scratch:
        first_df = scratch.materialize(persistent_df, replacing=persistent_df)
        first_dir = get_data_dir(first_df)
        second_df = scratch.materialize(first_df.union(first_df), replacing=first_df)
        assert not first_dir.exists()
        assert values(second_df, "id") == [0, 0, 1, 1]
    assert not get_data_dir(second_df).exists()
    assert values(persistent_df, "id") == [0, 1]
