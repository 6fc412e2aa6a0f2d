"""Tests for physical plan properties that affect performance at scale."""

import inspect
import re
import threading
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from pricedesk.cli import JOBS
from pricedesk.operators.intake import judge_captures
from pricedesk.operators.pages import with_site_root
from pricedesk.operators.report_health import flag_late_fetches
from pricedesk.sources.archive import read_archive
from pricedesk.sources.tables import read_table
from pricedesk.workspace import materialize
from tests.builders import write_tables

PLAN_LENGTH_SETTING = "spark.sql.maxPlanStringLength"


def needs_only_tables(job) -> bool:
    required = [
        name
        for name, param in inspect.signature(job).parameters.items()
        if param.default is param.empty
    ]
    return required == ["spark", "data_dir"]


@pytest.fixture(scope="module")
def on_empty_tables(spark, tmp_path_factory, side_by_side):
    data_dir = write_tables(tmp_path_factory.mktemp("empty"))
    thread_state = threading.local()
    original_init = DataFrameWriter.__init__

    def record_plan(df) -> None:
        thread_state.plans.append(df._jdf.queryExecution().executedPlan().toString())

    def record_plan_and_init(writer, df) -> None:
        record_plan(df)
        original_init(writer, df)

    def run_job(name: str):
        """Run a job and return the plans of all DataFrames it writes or returns, along with its result rows."""
        thread_state.plans = []
        result = JOBS[name](spark, data_dir)
        record_plan(result)
        return "\n".join(thread_state.plans), result.collect()

    original_max_length = spark.conf.get(PLAN_LENGTH_SETTING)
    spark.conf.set(PLAN_LENGTH_SETTING, "100000000")
    with patch.object(DataFrameWriter, "__init__", record_plan_and_init):
        results = side_by_side(run_job)
    spark.conf.set(PLAN_LENGTH_SETTING, original_max_length)
    return results


@pytest.fixture
def plan_of(capsys, settings):
    settings({PLAN_LENGTH_SETTING: "100000000"})

    def capture_plan(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_price_summary_reads_documents_once_without_shuffling_them(
    spark, sample_dir, plan_of, settings
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "16k",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    plan = plan_of(JOBS["price_summary"](spark, sample_dir), "formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", plan)
    assert shuffle_inputs and not any(
        re.search(r"\b(html|content)#", columns) for columns in shuffle_inputs
    )
    assert "Broadcast" not in plan
    scans = "".join(re.findall("ReadSchema.*", plan))
    assert (scans.count("html:"), scans.count("content:")) == (2, 1)
    assert "EqualTo(role,report)" in plan and "In(role, [listing,search])" in plan


def test_filtering_archive_by_large_run_set_does_not_shuffle_documents(
    spark, sample_dir, plan_of, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    archive = read_archive(spark, sample_dir)
    runs = read_table(spark, sample_dir, "runs").filter("feed_id = 1")
    pages = archive.of_runs(runs).pages
    assert not re.search(r"\) Exchange\nInput.*html#", plan_of(pages, "formatted"))
    assert pages.count() == archive.pages.join(runs, "run_id", "left_semi").count() > 0


def test_daily_prices_plan_excludes_other_cadences(spark, sample_dir, plan_of):
    plan = plan_of(JOBS["daily_prices"](spark, sample_dir))
    assert "Houston" in plan and not re.search("settlement|xlsx|Weekly", plan)


@pytest.mark.parametrize("name, limits", [("price_spikes", 1), ("top_daily_movers", 2)])
def test_window_group_limit_is_applied_before_shuffle(
    spark, sample_dir, plan_of, name, limits
):
    plan = plan_of(JOBS[name](spark, sample_dir))
    assert (
        len(re.findall("Exchange hash.*\n.*WindowGroupLimit.*Partial", plan)) == limits
    )
    assert "reference_date" not in plan


@pytest.mark.parametrize(
    "operator",
    [
        lambda pages, runs, feeds: with_site_root(pages, feeds),
        lambda pages, runs, feeds: flag_late_fetches(pages, runs, 60),
        lambda pages, runs, feeds: judge_captures(pages, runs),
    ],
    ids=["site_root", "lateness", "verdicts"],
)
def test_skewed_feed_or_run_triggers_aqe_skew_join(spark, plan_of, settings, operator):
    settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    join_key = F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id"))
    skewed_df = spark.range(30_000).withColumns(
        {
            "run_id": join_key,
            "feed_id": join_key,
            "run_date": F.expr("date'2024-01-05'"),
        }
    )
    noon = F.expr("timestamp_ntz'2024-01-05 12:00:00'")
    page_columns = {
        "url": F.lit("u"),
        "role": F.lit("report"),
        "status": F.lit(200),
        "fetched_at": noon,
        "html": F.lit(""),
    }
    pages = materialize(
        skewed_df.withColumnRenamed("id", "capture_id").withColumns(page_columns)
    )
    runs = materialize(
        skewed_df.withColumns(
            {"launched_at": noon, "feed_id": F.least("feed_id", F.lit(29_000))}
        )
    )
    feeds = materialize(spark.range(30_000).selectExpr("id feed_id", "'s' site_root"))

    result = operator(pages, runs, feeds)
    assert len(result.collect()) == 30_000
    assert "skew=true" in plan_of(result)


@pytest.mark.parametrize(
    "job, role",
    [
        ("daily_prices", "listing"),
        ("weekly_price", "search"),
        ("monthly_price", "listing"),
    ],
)
def test_each_cadence_pushes_down_its_role_filters(
    spark, sample_dir, plan_of, job, role
):
    plan = plan_of(JOBS[job](spark, sample_dir), "formatted")
    assert set(re.findall(r"(?:EqualTo|In)\(role, ?([^)]*)\)", plan)) == {
        role,
        "report",
    }
