"""Tests for atomic writes to warehouse tables."""

import pytest
from pyspark.sql.functions import col, lit, raise_error

from tallyhouse.runtime import create_literal_df
from tallyhouse.sources import warehouse as warehouse_module
from tallyhouse.sources.warehouse import Warehouse
from tests.support.comparing import assert_rows


@pytest.fixture
def rows(spark):
    return create_literal_df(
        spark, "id int, name string", [(1, "a"), (2, None), (None, "c")]
    )


def test_append_matches_columns_by_name_and_fills_missing_with_null(warehouse, rows):
    warehouse.append("t", rows.where("id = 1"), "note string, id bigint, name string")
    warehouse.append("t", rows.where("id = 2").selectExpr("id", "'late' AS note"))
    assert warehouse.read("t").dtypes == [
        ("note", "string"),
        ("id", "bigint"),
        ("name", "string"),
    ]
    assert_rows(warehouse.read("t"), [(None, 1, "a"), ("late", 2, None)])


def test_rejects_unknown_columns(warehouse, rows):
    warehouse.append("t", rows)
    with pytest.raises(ValueError, match="no column extra"):
        warehouse.append("t", rows.withColumn("extra", lit(1)))
    with pytest.raises(ValueError, match="no column extra"):
        warehouse.update("t", {"extra": lit(1)})


def test_update_skips_rows_where_condition_is_false_or_null(warehouse, rows):
    warehouse.replace("t", rows)
    warehouse.update("t", {"name": lit("x"), "id": col("id") + 10}, where=col("id") > 1)
    assert_rows(warehouse.read("t"), [(1, "a"), (12, "x"), (None, "c")])


def test_upsert_replaces_rows_with_the_same_key(spark, warehouse, rows):
    warehouse.replace("t", rows)
    updates_df = create_literal_df(
        spark, "id int, name string", [(None, "changed"), (4, "new")]
    )
    assert_rows(
        warehouse.upserted("t", updates_df, ["id"]),
        [(1, "a"), (2, None), (None, "changed"), (4, "new")],
    )


def test_failed_commit_leaves_warehouse_unchanged(spark, warehouse, rows):
    warehouse.commit(
        replace={"first": rows}, append={"second": rows}, progress={"job": 1}
    )
    failing_df = rows.withColumn("name", raise_error("made to fail").cast("string"))
    with pytest.raises(Exception, match="made to fail"):
        warehouse.commit(
            replace={"first": rows.limit(0), "third": failing_df},
            append={"second": rows},
            progress={"job": 2},
        )

    reopened = Warehouse(spark, warehouse.root)
    assert (reopened.tables(), reopened.progress("job")) == (["first", "second"], 1)
    assert_rows(reopened.read("first"), rows)
    assert_rows(reopened.read("second"), rows)


def test_snapshot_remains_readable_after_table_is_replaced(warehouse, rows):
    snapshot_df = warehouse.replace("t", rows)
    assert_rows(warehouse.replace("t", rows.limit(0)), [])
    assert_rows(snapshot_df, rows)
    assert_rows(warehouse.spark.read.parquet(*warehouse.unused_folders("t")), rows)


def test_reading_missing_table_raises_unless_schema_is_provided(warehouse):
    assert warehouse.read("t", "id int").isEmpty()
    with pytest.raises(KeyError):
        warehouse.read("t")


def test_repeated_appends_are_compacted(spark, warehouse, monkeypatch):
    monkeypatch.setattr(warehouse_module, "FOLDERS_PER_MERGE", 2)
    for row_id in range(9):
        assert_rows(
            warehouse.write({"t": spark.range(row_id, row_id + 1, 1, 1)}, "append")[
                "t"
            ],
            [(row_id,)],
        )
    stored_df = Warehouse(spark, warehouse.root).read("t")
    assert_rows(stored_df, spark.range(9))
    assert len({file.rpartition("/")[0] for file in stored_df.inputFiles()}) == 2
