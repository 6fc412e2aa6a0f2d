"""Cached parse results let later jobs skip parsing and allow rules to be trialled on the whole archive."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from pricedesk import DEFAULT_RULES
from pricedesk.plans.prices.bookkeeping import merge_price_history
from pricedesk.plans.reports.health import explain_missing_prices, hand_check_sample
from pricedesk.plans.reports.reruns import trial_extraction_rules
from pricedesk.plans.reports.summary import price_summary
from tests import brute_force
from tests import builders as b
from tests.comparing import assert_rows

TUESDAY = date(2024, 1, 16)
TRIAL_WORDING = brute_force.ExtractionRules(
    "Daily North America -",
    "Benzene (",
    "Contract",
    ("settlement price of", "average value of", "agreed level of", "final figure of"),
)


def blank_content(table_rows: dict[str, list[dict]]) -> dict[str, list[dict]]:
    """Return the tables with null html and content, so that a reparsed document yields no price."""
    return {
        name: [row | {"html": None, "content": None} for row in rows]
        for name, rows in table_rows.items()
    }


def count_loads(readings_dir: str) -> dict[str, int]:
    return {
        kind_dir.name: len(list(kind_dir.glob("*/load=*")))
        for kind_dir in Path(readings_dir).iterdir()
    }


def test_audits_and_price_history_reuse_cached_parse_results(spark, tables, out_dir):
    rows = b.complete_run(b.run(1))
    price_summary(spark, tables(**rows), readings_dir=out_dir)
    blank_dir = tables(**blank_content(rows))
    assert_rows(
        hand_check_sample(spark, blank_dir, readings_dir=out_dir)
        .groupBy("status")
        .count(),
        [("ok", 5)],
    )
    assert (
        merge_price_history(spark, blank_dir, readings_dir=out_dir)
        .dropna(subset="price")
        .count()
        == 5
    )
    assert (
        explain_missing_prices(spark, blank_dir, readings_dir=out_dir).collect() == []
    )


def test_cache_adds_late_and_new_documents_and_ignores_deleted_ones(
    spark, tables, out_dir
):
    cached = b.complete_run(b.run(1))
    price_summary(spark, tables(**cached), readings_dir=out_dir)
    refetch = b.capture(
        99, b.daily_page("January 1 to 3"), url=f"{b.SITE}/d", seconds=3_000_000
    )
    rows = b.union_tables(
        blank_content(cached),
        {"report_pages": [refetch]},
        b.complete_run(b.run(2, TUESDAY), low=100),
    )
    del rows["report_pages"][4]

    result = price_summary(spark, tables(**rows), readings_dir=out_dir).filter(
        "ordinal in (0, 3, 4)"
    )
    assert_rows(
        result.select("run_id", "ordinal", "value"),
        [(1, 0, 2.0), (1, 3, 313.0), (1, 4, None), (2, 0, 102.5)],
    )


def test_trial_matches_diff_of_two_brute_force_summaries(spark, data_dir):
    def classify_effect(before: float | None, after: float | None) -> str:
        effects = {
            "same_value": before == after,
            "gained": before is None,
            "lost": after is None,
        }
        return next(filter(effects.get, effects), "changed")

    expected = []
    for old, new in zip(
        brute_force.summary(data_dir),
        brute_force.summary(data_dir, wording=TRIAL_WORDING),
    ):
        values = [
            row[name] for name in ("url", "value", "status") for row in (old, new)
        ]
        if values[::2] != values[1::2]:
            expected.append(
                (
                    *map(old.get, ("run_id", "ordinal", "feed_id", "run_date")),
                    *values,
                    classify_effect(*values[2:4]),
                )
            )
    assert expected
    assert_rows(trial_extraction_rules(spark, data_dir), expected)


def test_first_trial_scans_each_page_type_once(spark, tables, out_dir, monkeypatch):
    def spy_writer_init(
        writer: DataFrameWriter, df, original_init=DataFrameWriter.__init__
    ) -> None:
        scanned.append(any("report_pages.parquet" in file for file in df.inputFiles()))
        original_init(writer, df)

    scanned = []
    data_dir = tables(**b.complete_run(b.run(1)))
    monkeypatch.setattr(DataFrameWriter, "__init__", spy_writer_init)
    effects = trial_extraction_rules(spark, data_dir, out_dir)
    assert sum(scanned) == 2
    assert not any("report_pages.parquet" in file for file in effects.inputFiles())
    assert count_loads(out_dir) == {"index_pages": 2, "report_pages": 2, "workbooks": 2}
    assert not list(Path(out_dir).glob("*/*/staged=*"))


def test_later_trial_reparses_only_documents_affected_by_rule_changes(
    spark, tables, out_dir
):
    rows = b.complete_run(b.run(1))
    contract_rules = replace(DEFAULT_RULES, price_kind="Contract", month_first_days=1)
    assert (
        trial_extraction_rules(spark, tables(**rows), out_dir, DEFAULT_RULES).collect()
        == []
    )
    for input_rows in (
        rows | {"report_pages": blank_content(rows)["report_pages"]},
        blank_content(rows),
    ):
        effects = trial_extraction_rules(
            spark, tables(**input_rows), out_dir, contract_rules
        )
        expected = [(3, 313.0, 320.0, "ok", "changed"), (4, 345.0, None, None, "lost")]
        assert_rows(
            effects.select("ordinal", "old_value", "new_value", "new_status", "effect"),
            expected,
        )
        assert count_loads(out_dir) == {
            "index_pages": 1,
            "report_pages": 1,
            "workbooks": 2,
        }
