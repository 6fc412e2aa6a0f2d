"""Tests for capture ingestion, validation and storage."""

import re
from collections import Counter
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from pricedesk.plans.pages import intake
from pricedesk.sinks.pages import PageStore
from tests import builders as b
from tests.brute_force import group_rows
from tests.comparing import assert_rows, collect_sorted_rows
from tests.faults import SimulatedCrash, crash_at_commit


def verdict(capture: dict, run: dict | None) -> str:
    html = capture["html"] or ""
    violations = {
        "unknown_run": run is None,
        "run_mismatch": run
        and any(run[name] != capture[name] for name in ("feed_id", "run_date")),
        "bad_role": capture["role"] not in ("listing", "search", "report"),
        "bad_url": not capture["url"].lower().startswith(("http://", "https://")),
        "no_answer": capture["status"] is None,
        "http_error": capture["status"] != 200,
        "blank": not html.strip(),
        "cut_short": "</html>" not in html.lower(),
    }
    return next(filter(violations.get, violations), "ok")


def latest_captures(captures: list[dict]) -> list[dict]:
    return [
        max(rows, key=lambda row: (row["fetched_at"], row["capture_id"]))
        | {"first_fetched_at": min(row["fetched_at"] for row in rows)}
        for rows in group_rows(captures, "run_id", "url").values()
    ]


def fetches(spark, *rows):
    """Build a DataFrame of captures for one run from (capture_id, url, day of January 2024) tuples."""
    defaults = {
        "run_id": 1,
        "feed_id": 1,
        "run_date": b.FRIDAY,
        "role": "report",
        "status": 200,
    }
    records = (
        {
            "capture_id": n,
            "url": url,
            "fetched_at": datetime(2024, 1, day),
            "html": str(n),
        }
        for n, url, day in rows
    )
    return b.make_dataframe(
        spark, "report_pages", [defaults | record for record in records]
    )


def test_validate_captures(spark, data_dir, out_dir):
    runs = {run["run_id"]: run for run in b.load_rows(data_dir, "runs")}
    expected_counts = Counter(
        (
            row["capture_id"],
            row["run_id"],
            verdict(row, runs.get(row["run_id"])),
            row["html"],
        )
        for row in b.load_rows(data_dir, "report_pages")
    )
    assert_rows(
        intake.validate_captures(spark, data_dir, out_dir),
        [(*key[:2], n, key[2]) for key, n in expected_counts.items()],
    )
    for partition, is_valid in (("accepted", True), ("quarantine", False)):
        stored_df = spark.read.parquet(f"{out_dir}/captures/shelf={partition}").select(
            "capture_id", "run_id", "verdict", "html"
        )
        assert_rows(
            stored_df, [key for key in expected_counts if (key[2] == "ok") == is_valid]
        )


def test_upsert_latest_captures(spark, data_dir):
    result = intake.upsert_latest_captures(spark, data_dir)
    expected = latest_captures(b.load_rows(data_dir, "report_pages"))
    assert_rows(
        result,
        [
            (
                *map(row.get, result.columns[:-1]),
                None if row["html"] is None else len(row["html"]),
            )
            for row in expected
        ],
    )


def test_page_store_load_is_atomic_idempotent_and_order_independent(
    spark, odd_dir, out_dir
):
    captures = b.load_rows(odd_dir, "report_pages")
    batches = [
        b.make_dataframe(spark, "report_pages", captures[start::3])
        for start in range(3)
    ]
    PageStore(spark, out_dir).load(batches[2])
    rows_before_crash = collect_sorted_rows(PageStore(spark, out_dir).read())
    with crash_at_commit(1), pytest.raises(SimulatedCrash):
        PageStore(spark, out_dir).load(batches[0])
    assert_rows(PageStore(spark, out_dir).read(), rows_before_crash)

    for batch in batches:
        PageStore(spark, out_dir).load(batch)
    stored_df = PageStore(spark, out_dir).read()
    assert_rows(
        stored_df,
        [map(row.get, stored_df.columns) for row in latest_captures(captures)],
    )


def test_page_store_rewrites_only_changed_partitions(spark, out_dir):
    store = PageStore(spark, out_dir)

    def load_and_get_written_days(*rows) -> set[int]:
        old_files = set(store.read().inputFiles())
        store.load(fetches(spark, *rows))
        return {
            int(re.search(r"day=2024-01-(\d+)", file)[1])
            for file in set(store.read().inputFiles()) - old_files
        }

    initial_rows = [(1, "a", 2), (2, "a", 6), (3, "b", 4), (4, "c", 5)]
    assert load_and_get_written_days(*initial_rows) == {2, 4, 5}
    assert (
        load_and_get_written_days(*initial_rows) == load_and_get_written_days() == set()
    )
    assert load_and_get_written_days((5, "a", 4), (6, "b", 9)) == {4}
    assert load_and_get_written_days((7, "c", 1)) == {1}
    stored_df = store.read().selectExpr("url", "html", "day(first_fetched_at)")
    assert_rows(stored_df, [("a", "2", 2), ("b", "6", 4), ("c", "4", 1)])


def test_page_store_shuffles_html_once(spark, out_dir, settings, capsys):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    store = PageStore(spark, out_dir)
    original_init = DataFrameWriter.__init__
    store.load(fetches(spark, (1, "a", 2)))

    def explain_and_init(writer, df) -> None:
        df.explain("formatted")
        original_init(writer, df)

    with patch.object(DataFrameWriter, "__init__", explain_and_init):
        store.load(fetches(spark, (2, "a", 3)))
    compare_plan, index_plan, merge_plan = capsys.readouterr().out.split(
        "== Physical Plan =="
    )[1:]
    assert "html" not in "".join(
        re.findall("ReadSchema.*|Functions.*", compare_plan + index_plan)
    )
    # Expect one exchange for the pages and one for the keys of pages that stay in their partition.
    assert len(re.findall(r"\) Exchange\n", merge_plan)) == 2


def test_scan_report_pages_preserves_exact_content(spark, tmp_path, out_dir):
    texts = [
        " \r\n<p>시황 📈</p>\n\n",
        "\N{ZERO WIDTH NO-BREAK SPACE}\0x",
        "long " * 300_000,
    ]
    partition_dir = (
        tmp_path
        / "run_date=1999-01-01"
        / "tree"
        / "run_date=2024-01-05"
        / "role=a%2Fb c+d"
    )
    partition_dir.mkdir(parents=True)
    for index, text in enumerate(texts):
        (partition_dir / f"{index - 1}.html").write_bytes(text.encode())
    result = intake.scan_report_pages(spark, str(partition_dir.parents[1]), out_dir)
    assert_rows(
        result,
        [
            (n - 1, b.FRIDAY, "a/b c+d", len(text.encode()), text)
            for n, text in enumerate(texts)
        ],
    )
    assert any(Path(out_dir, "loaded_pages").glob("*/run_date=2024-01-05/*.parquet"))


def test_scan_report_pages_raises_on_unexpected_path(spark, tmp_path):
    (tmp_path / "index.html").write_text("x")
    with pytest.raises(Exception, match="unexpected path"):
        intake.scan_report_pages(spark, str(tmp_path))
