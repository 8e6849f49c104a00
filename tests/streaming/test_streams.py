"""Tests that streams match batch results regardless of input order, micro-batch boundaries, restarts and replays."""

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.ingestion import offers
from tallyhouse.plans.streams import catch_up
from tallyhouse.sources.warehouse import Warehouse
from tests.support.comparing import assert_rows
from tests.support.files import make_workbook

NUM_DELIVERIES = 3
INPUTS = {
    "process_log_alerts_stream": ["process_log"],
    "campaign_responses_stream": ["contact_history", "contact_responses"],
    "latest_load_upsert_stream": ["table_loads"],
}


def write_delivery(data_dir, landing_dir, table_name, delivery, shuffled):
    """Write one slice of a sample table to the stream's source directory."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    indices = list(range(len(table)))
    if shuffled:
        random.Random(7).shuffle(indices)
    part_indices = indices[
        len(indices)
        * delivery
        // NUM_DELIVERIES : len(indices)
        * (delivery + 1)
        // NUM_DELIVERIES
    ]
    folder = landing_dir / f"{table_name}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(table.take(part_indices), folder / f"part-{delivery}.parquet")
    backdate_file(folder / f"part-{delivery}.parquet", years=delivery)


def backdate_file(path, years):
    """Backdate a file by ``years`` to simulate a backfill that preserves modification times."""
    mtime = path.stat().st_mtime - years * 365 * 86_400
    os.utime(path, (mtime, mtime))


def crash_after_commit(monkeypatch, run_stream):
    """Fail ``run_stream`` between the warehouse commit and the checkpoint commit, so Spark replays the batch."""
    original_commit = Warehouse.commit

    def commit_and_crash(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise RuntimeError("made to fail")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made to fail"
    ):
        patch.setattr(Warehouse, "commit", commit_and_crash)
        run_stream()


def test_directory_stream_loads_each_workbook_exactly_once(
    spark, warehouse, tmp_path, monkeypatch
):
    sender_dir = tmp_path / "inbox" / "sender"
    sender_dir.mkdir(parents=True)

    def run_stream():
        catch_up.load_offers_stream(
            spark, "unused", warehouse.root, inbox_dir=str(sender_dir.parent)
        )

    (sender_dir / "first.xlsx").write_bytes(
        make_workbook([offers.SHEET_COLUMNS, [1], [1]])
    )
    run_stream()
    (sender_dir / "second.xlsx").write_bytes(make_workbook([offers.SHEET_COLUMNS, [2]]))
    # Simulate a corrupt workbook.
    (sender_dir / "broken.xlsx").write_bytes(b"no workbook")
    crash_after_commit(monkeypatch, run_stream)
    run_stream()

    assert_rows(
        warehouse.read(offers.OFFERS_TABLE).select("client_id"),
        [("1",), ("1",), ("2",)],
    )
    assert_rows(
        warehouse.read(offers.RECEIPTS_TABLE).select(
            "file_name", "outcome", "rows_loaded"
        ),
        [
            ("first.xlsx", "loaded", 2),
            ("second.xlsx", "loaded", 1),
            ("broken.xlsx", "rejected", 0),
        ],
    )

    (sender_dir / "broken.xlsx").write_bytes(make_workbook([offers.SHEET_COLUMNS, [3]]))
    backdate_file(sender_dir / "broken.xlsx", years=1)
    run_stream()
    run_stream()
    assert_rows(
        warehouse.read(offers.OFFERS_TABLE).select("client_id"),
        [("1",), ("1",), ("2",), ("3",)],
    )


def test_loads_backdated_landed_files(spark, data_dir, tmp_path):
    for delivery in range(NUM_DELIVERIES):
        write_delivery(data_dir, tmp_path, "landed_files", delivery, shuffled=True)
        outcomes_df = catch_up.load_offers_stream(
            spark, str(tmp_path), str(tmp_path / "output")
        )
    assert_rows(outcomes_df, catch_up.load_offers_stream(spark, data_dir))
