"""Streams take a backlog of small files in few batches. All files are made up."""

from __future__ import annotations

from floorline.session import run_folder
from floorline.streaming.ledger import ingested_rejects, start_ledger_ingest


def batches(queries) -> int:
    """Batches with input until all ``queries`` have ended."""
    for query in queries:
        query.awaitTermination()
    return sum(progress["numInputRows"] > 0 for query in queries for progress in query.recentProgress)


def test_many_small_printouts_need_one_batch(spark, tmp_path):
    out = run_folder(spark, "printout_batches_test")
    start = lambda size: [start_ledger_ingest(spark, str(tmp_path), f"{out}/ledger", f"{out}/checkpoint", size)]
    add = lambda first: [(tmp_path / f"{i}.txt").write_text(f"01/01/2025 entry {i}\n") for i in range(first, first + 6)]
    add(0)
    assert batches(start(1 << 30)) == 1
    add(6)
    assert batches(start(50)) > 1  # a small limit still holds, and the files before are not read again
    assert sorted(r["source_file"] for r in ingested_rejects(spark, out + "/ledger").collect()) == sorted(f"{i}.txt" for i in range(12))
