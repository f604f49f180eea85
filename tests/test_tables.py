from __future__ import annotations

from types import SimpleNamespace

import pytest

from tests.builders import make_dataframe
from tests.comparing import assert_same_rows
from tripkit.schemas import LONG, STRING, schema
from tripkit.sources import tables
from tripkit.sources.tables import KeyedTable, IngestLedger
from tripkit.workspace import shared_root

COUNTS_SCHEMA = schema(name=STRING, count=LONG)


def test_keyed_table_returns_latest_rows_across_compactions_and_replays(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), COUNTS_SCHEMA, key=["name"], fold_every=2)
    assert table.read().isEmpty()
    expected = {}
    for version, updates in enumerate(
        [{"a": 1, None: 1}, {"b": 2}, {None: 3}, {}, {"a": 5}]
    ):
        table.upsert(
            make_dataframe(spark, COUNTS_SCHEMA, [("from a failed attempt", 0)]),
            version,
        )
        assert_same_rows(table.read(before=version), expected.items())
        table.upsert(make_dataframe(spark, COUNTS_SCHEMA, updates.items()), version)
        expected |= updates
        assert_same_rows(table.read(), expected.items())
    with pytest.raises(ValueError, match="past version 0"):
        table.upsert(make_dataframe(spark, COUNTS_SCHEMA, []), 0)


def test_compaction_bounds_number_of_versions_and_ledger_entries(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "FOLD_EVERY", 2)
    table = KeyedTable(spark, str(tmp_path), COUNTS_SCHEMA, key=["name"], fold_every=2)
    ledger = IngestLedger(spark, str(tmp_path), "inputs", COUNTS_SCHEMA)
    for version in range(10):
        df = make_dataframe(spark, COUNTS_SCHEMA, [(str(version), version)])
        table.upsert(df, version)
        ledger.record(df)
        assert (
            len(list(tmp_path.glob("batch=*"))) <= 6
            and len(list(tmp_path.glob("_ledgers/*/batch=*"))) <= 5
        )
    for store in (table, ledger):
        assert_same_rows(
            store.read(), [(str(version), version) for version in range(10)]
        )


def test_versions_from_previous_run_are_retained(spark, tmp_path):
    KeyedTable(spark, str(tmp_path), COUNTS_SCHEMA, key=["name"]).upsert(
        make_dataframe(spark, COUNTS_SCHEMA, [("a", 1)]), 0
    )
    existing_paths = set(tmp_path.iterdir())
    reopened_table = KeyedTable(
        spark, str(tmp_path), COUNTS_SCHEMA, key=["name"], fold_every=1
    )
    for version in range(1, 5):
        reopened_table.upsert(make_dataframe(spark, COUNTS_SCHEMA, []), version)
    assert existing_paths <= set(tmp_path.iterdir())
    assert_same_rows(reopened_table.read(), [("a", 1)])


def make_stub_session(master: str, checkpoint_dir: str | None) -> SimpleNamespace:
    """Return a SparkSession stub with only the attributes that ``shared_root`` uses."""
    registered_dirs = []
    spark_context = SimpleNamespace(
        master=master,
        setCheckpointDir=registered_dirs.append,
        getCheckpointDir=lambda: next(iter(registered_dirs), None),
    )
    return SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_shared_root_uses_configured_checkpoint_dir():
    assert shared_root(make_stub_session("yarn", "hdfs:///shared/")) == "hdfs:///shared"


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_shared_root_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(make_stub_session(master, None))


def test_shared_root_reuses_temp_dir_in_local_mode(monkeypatch, tmp_path):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = make_stub_session("local[2]", None)
    assert shared_root(session) == shared_root(session) == str(next(tmp_path.iterdir()))
