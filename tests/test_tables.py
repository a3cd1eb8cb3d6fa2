"""Tests for table storage, run documents, the catalog and the shared scratch directory."""

import json
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, expr, lit, md5, raise_error, when

from assaylake import Lake, Run, filesystem, workspace
from assaylake.operators.ranking import keep_last
from assaylake.sources import catalog, compaction
from assaylake.sources.documents import RunDocumentStore
from assaylake.sources.ledgers import KeyedTable, insert_if_absent
from assaylake.sources.tables import Table
from tests.comparison import collect_sorted_values
from tests.frames import day, create_df

SCHEMA = {"key": "string", "order_date": "date"}


@pytest.fixture
def rows(spark):
    """Return a factory that builds a DataFrame from `key=<day of the month>` arguments."""
    return lambda **days: create_df(
        spark,
        SCHEMA,
        [
            {"key": key, "order_date": day(day_of_month)}
            for key, day_of_month in days.items()
        ],
    )


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(
        spark, str(tmp_path / "a table [1]"), SCHEMA, partition_by="order_date"
    )


def test_batch_append_is_idempotent_even_after_compaction(table, rows):
    assert not table.exists() and table.read().isEmpty()
    table.append(rows(a=1), "first")
    table.append(rows(b=1), "second")
    table.append(rows(a=1), "first")
    assert collect_sorted_values(table.read_batch("second"), "key") == ["b"]
    compaction.compact(table)
    table.append(rows(b=1), "second")
    assert collect_sorted_values(table.read(), "key") == ["a", "b"]
    assert len(table.files()) == 1 and table.has_absorbed("second")


@pytest.mark.parametrize(
    "write",
    [Table.replace, Table.replace_partitions, partial(Table.append, batch="next")],
)
def test_failed_write_leaves_table_unchanged(table, rows, write):
    table.replace(rows(a=1))
    failing_df = rows(b=2, c=3).withColumn(
        "key", when(col("key") == "c", raise_error("disk full")).otherwise("b")
    )
    with pytest.raises(Exception, match="disk full"):
        write(table, failing_df)
    assert collect_sorted_values(table.read(), "key") == ["a"]
    write(table, rows(b=2))
    assert "b" in collect_sorted_values(table.read(), "key")


def test_table_is_readable_as_plain_parquet_after_replace_and_append(
    spark, table, rows
):
    table.replace(rows(a=1, b=2))
    table.replace(rows(c=1))
    table.append(rows(d=1, e=3), "more")
    actual_df = spark.read.parquet(filesystem.escape_glob(table.path))
    assert collect_sorted_values(actual_df, *SCHEMA) == [
        ("c", day(1)),
        ("d", day(1)),
        ("e", day(3)),
    ]
    assert len(list(Path(table.path).rglob("*.parquet"))) == 3


def test_replace_files_preserves_existing_files_on_task_failure(table, rows):
    table.replace(rows(a=1))
    with pytest.raises(Exception, match="disk full"):
        table.replace_files(
            table.files(), rows(b=2).withColumn("key", raise_error("disk full"))
        )
    assert collect_sorted_values(table.read(), "key") == ["a"]


@pytest.mark.parametrize("renames_done", [0, 1, 2, 3])
def test_compaction_interrupted_between_renames_does_not_lose_or_duplicate_rows(
    table, rows, monkeypatch, renames_done
):
    table.append(rows(a=1), "first")
    table.append(rows(b=1), "second")
    original_move_all = filesystem.move_all

    def move_then_fail(spark, folder, renames):
        original_move_all(spark, folder, renames[:renames_done])
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "move_all", move_then_fail)
        compaction.compact(table)
    assert (
        collect_sorted_values(table.read(), "key") == ["a", "b"]
        and len(table.files()) == 1
    )


def test_compaction_reaches_target_file_size_and_skips_compact_partitions(
    spark, table, rows
):
    table.append(rows(a=1))
    for i in range(9):
        keys_df = spark.range(2000).select(
            md5(expr(f"concat(id, '/{i}')")).alias("key")
        )
        table.append(keys_df.withColumn("order_date", lit(None)))
    unaffected_files = table.files([day(1)])
    target_bytes = sum(table.files([None]).values()) // 3
    compaction.compact(table, target_bytes)
    compacted_files = table.files([None])
    assert list(compacted_files.values()) == pytest.approx([target_bytes] * 3, rel=0.1)
    compaction.compact(table, target_bytes)
    assert (
        table.files() == unaffected_files | compacted_files
        and table.read().distinct().count() == 18_001
    )


def test_writes_do_not_modify_external_data_files(spark, tmp_path, rows):
    rows(a=1).select("order_date").write.parquet(str(tmp_path / "old"))
    external_files = sorted((tmp_path / "old").iterdir())
    stale_dates = Lake(
        spark, str(tmp_path / "lake"), existing={"stale_dates": str(tmp_path / "old")}
    ).stale_dates
    stale_dates.append(rows(b=2), "more")
    assert collect_sorted_values(stale_dates.read(), "order_date") == [day(1), day(2)]
    stale_dates.replace(rows(c=3))
    assert collect_sorted_values(stale_dates.read(), "order_date") == [day(3)]
    assert sorted((tmp_path / "old").iterdir()) == external_files


@pytest.mark.parametrize(
    "layout", [{"partition_by": "order_date"}, {"bucket_by": ["key"]}]
)
def test_insert_if_absent_keeps_first_record_per_key(spark, tmp_path, rows, layout):
    ledger = Table(spark, str(tmp_path / "a ledger [1]"), SCHEMA, **layout)
    for batch_df in (rows(a=1), rows(a=2, b=2), rows(b=3, c=3)):
        insert_if_absent(ledger, batch_df, ["key"])
    assert collect_sorted_values(ledger.read(), *SCHEMA) == [
        ("a", day(1)),
        ("b", day(2)),
        ("c", day(3)),
    ]


def test_ledger_file_count_stays_bounded_across_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(compaction, "SURPLUS_FILES", 2)
    ledger = Table(spark, str(tmp_path / "ledger"), {"id": "bigint"}, bucket_by=["id"])
    for i in range(1, 8):
        insert_if_absent(ledger, spark.range(100 * i), ["id"])
        assert len(ledger.files()) < 3 * ledger.buckets()
    assert collect_sorted_values(ledger.read(), "id") == list(range(700))


def test_out_of_order_upsert_does_not_overwrite_newer_record(table, rows, monkeypatch):
    monkeypatch.setattr(compaction, "SURPLUS_FILES", 1)
    keyed_table = KeyedTable(
        table, partial(keep_last, keys=["key"], order_by=["order_date"])
    )
    for i, batch_df in enumerate((rows(a=5), rows(b=1), rows(a=1), rows(a=2, b=3))):
        keyed_table.upsert(batch_df, f"load{i}")
    assert collect_sorted_values(keyed_table.read(), *SCHEMA) == [
        ("a", day(5)),
        ("b", day(3)),
    ]


def test_partition_overwrite_leaves_other_partitions_unchanged(spark, tmp_path, rows):
    mart = Table(spark, str(tmp_path / "mart"), SCHEMA, partition_by="order_date")
    mart.replace_partitions(rows(a=1, b=2))
    unaffected_files = sorted((tmp_path / "mart" / f"order_date={day(1)}").iterdir())
    mart.replace_partitions(rows(c=2))
    assert collect_sorted_values(mart.read(), "key") == ["a", "c"]
    assert (
        sorted((tmp_path / "mart" / f"order_date={day(1)}").iterdir())
        == unaffected_files
    )
    mart.replace(rows(d=3))
    assert collect_sorted_values(mart.read(), "key") == ["d"]


def test_run_document_is_read_by_id_and_overwritten_on_rerun(spark, tmp_path):
    schema = {"pipeline_run_id": "string", "score": "double"}
    store = RunDocumentStore(spark, str(tmp_path), schema)
    for scores in ({"": 9.0, "a/../b": 8.0, "c": 7.0}, {"a/../b": 1.0}):
        store.write(
            create_df(
                spark, schema, [dict(zip(schema, entry)) for entry in scores.items()]
            )
        )
    assert collect_sorted_values(store.read(), *schema) == [
        ("", 9.0),
        ("a/../b", 1.0),
        ("c", 7.0),
    ]
    assert collect_sorted_values(store.read(["a/../b", "absent"]), "score") == [1.0]
    assert len(list(tmp_path.iterdir())) == 3
    assert json.loads((tmp_path / "c.json").read_text()) == {
        "pipeline_run_id": "c",
        "score": 7.0,
    }


def test_document_read_limits_partition_count_and_skips_hidden_files(spark, tmp_path):
    run_ids = sorted(f"run é {i}" for i in range(2500))
    for name in (*run_ids, ".draft", "_note"):
        (tmp_path / f"{name}.json").write_text(json.dumps({"pipeline_run_id": name}))
    documents_df = RunDocumentStore(
        spark, str(tmp_path), {"pipeline_run_id": "string"}
    ).read()
    assert collect_sorted_values(documents_df, "pipeline_run_id") == run_ids
    assert (
        1 < documents_df.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    )


def test_create_or_append_creates_then_appends_and_propagates_errors(
    spark, tmp_path, rows
):
    catalog.create_database(spark, "deliveries", str(tmp_path))
    assert catalog.read_table_if_exists(spark, "deliveries.facts") is None
    catalog.create_or_append(rows(a=1), "deliveries.facts")
    catalog.create_or_append(rows(a=1, b=1), "deliveries.facts")
    with pytest.raises(AnalysisException):
        catalog.create_or_append(rows(c=1).drop("key"), "deliveries.facts")
    assert collect_sorted_values(
        catalog.read_table_if_exists(spark, "deliveries.facts"), "key"
    ) == ["a", "a", "b"]


@pytest.mark.parametrize("run_id", ["", "..", "a/b", "_a", "a*", "a+b", "base"])
def test_run_id_must_be_a_safe_directory_name(run_id):
    with pytest.raises(ValueError):
        Run(run_id)


def test_materialize_writes_to_configured_shared_folder(spark, rows):
    files = workspace.materialize(rows(a=1)).inputFiles()
    assert files and all(
        spark.conf.get(workspace.SHARED_FOLDER_SETTING) in file for file in files
    )


def test_get_shared_folder_raises_when_unconfigured_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=workspace.SHARED_FOLDER_SETTING):
        workspace.get_shared_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context)
        )
