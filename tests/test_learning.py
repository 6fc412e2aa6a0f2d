"""Tests that the models are accurate on held-out data and free of data leakage."""

import re
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from pricedesk.learning import (
    entry_errors,
    feed_clusters,
    forecasts,
    page_kinds,
    reworded_prices,
    sheet_layouts,
)
from pricedesk.operators.book import valid_prices
from pricedesk.plans.models import learned
from pricedesk.sources.tables import read_table
from tests import builders as b
from tests.comparing import assert_rows, assert_same_table, collect_sorted_rows, stated

SEPTEMBER = date(2023, 9, 1)
OCTOBER = date(2023, 10, 1)
MARCH = date(2024, 3, 1)


@pytest.fixture
def history(spark, sample_dir):
    return read_table(spark, sample_dir, "price_history")


def triple_prices(history, condition):
    return history.withColumn(
        "price", F.when(condition, 3).otherwise(1) * F.col("price")
    )


@pytest.mark.parametrize(
    "job, cases, learned, allowed",
    [
        (
            learned.forecast_daily_price,
            "daily_forecast_cases",
            "forecast",
            "forecast > 0 and forecast < 1e300",
        ),
        (
            learned.predict_contract_price,
            "contract_forecast_cases",
            "predicted",
            "predicted > 0 and predicted < 1e300",
        ),
        (
            learned.score_entry_errors,
            "entry_error_cases",
            "score",
            "score between 0 and 1",
        ),
        (
            learned.cluster_feeds,
            "feed_move_counts",
            "cluster",
            "cluster between 0 and 3",
        ),
        (
            learned.classify_report_pages,
            "page_kind_cases",
            "predicted",
            "predicted is not null",
        ),
    ],
)
def test_every_example_gets_a_valid_prediction(
    spark, data_dir, job, cases, learned, allowed
):
    assert_same_table(
        job(spark, data_dir).filter(allowed).drop(learned), stated(cases, data_dir)
    )


def test_daily_forecast_beats_naive_baseline_without_leakage(history, out_dir):
    result = forecasts.forecast_daily_price(valid_prices(history), SEPTEMBER, out_dir)
    pdf = result.toPandas()
    assert (pdf.forecast - pdf.price).abs().median() < 0.9 * (
        pdf.previous_price - pdf.price
    ).abs().median()

    cutoff = date(2023, 10, 10)
    perturbed_df = forecasts.forecast_daily_price(
        valid_prices(triple_prices(history, F.col("run_date") >= cutoff)), SEPTEMBER
    )
    predictions = [
        df.filter(F.col("run_date") <= cutoff).drop("price")
        for df in (perturbed_df, result)
    ]
    assert_rows(predictions[0], collect_sorted_rows(predictions[1]))


def test_contract_prediction_beats_naive_baseline_without_leakage(history):
    result = forecasts.predict_contract_price(valid_prices(history), date(2023, 8, 1))
    pdf = result.toPandas()
    naive_error = (pdf.previous_contract - pdf.contract).abs().median()
    assert (pdf.predicted - pdf.contract).abs().median() < 0.4 * naive_error

    is_future_or_target = (F.col("run_date") >= OCTOBER) | F.expr(
        "ordinal = 4 and reference_date = '20231001'"
    )
    perturbed_df = forecasts.predict_contract_price(
        valid_prices(triple_prices(history, is_future_or_target)), date(2023, 8, 1)
    )
    predictions = [
        df.filter(F.col("month") == OCTOBER).drop("contract")
        for df in (perturbed_df, result)
    ]
    assert_rows(predictions[0], collect_sorted_rows(predictions[1]))


def test_incorrect_entries_score_higher_without_leakage(history):
    result = entry_errors.score_entry_errors(history, SEPTEMBER)
    pdf = result.toPandas()
    n_errors = pdf.wrong.sum()
    roc_auc = (pdf.score.rank()[pdf.wrong].mean() - (n_errors + 1) / 2) / (
        len(pdf) - n_errors
    )
    assert n_errors >= 20 and roc_auc > 0.97

    as_of_scores = entry_errors.score_entry_errors(
        history.filter(F.col("recorded_at") < datetime(2023, 11, 8, 7)), SEPTEMBER
    )
    joined_df = as_of_scores.drop("wrong").join(
        result.selectExpr("entry_id", "score final_score"), "entry_id"
    )
    assert (
        joined_df.count() > 1000
        and joined_df.filter("abs(score - final_score) > 1e-6").isEmpty()
    )


def test_clusters_explain_most_of_the_variance(history):
    clusters = (
        feed_clusters.cluster_feeds(valid_prices(history))
        .toPandas()
        .set_index("feed_id")
        .cluster
    )
    log_returns = feed_clusters.compute_monthly_log_returns(
        valid_prices(history)
    ).toPandas()
    profiles = (
        log_returns.pivot(index="feed_id", columns="month", values="move")
        .loc[clusters.index]
        .fillna(0)
    )
    within_cluster_sse = (
        ((profiles - profiles.groupby(clusters).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert (
        within_cluster_sse < 0.5 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )


@pytest.mark.parametrize("trends", [[1], [1, 1, 1, 1, 1], [0, 1, 2, 1]])
def test_fewer_distinct_profiles_than_clusters(spark, tables, trends):
    rows = [
        b.price_entry(
            feed_id * 100 + month,
            date(2023, month, 1),
            300.0 + trend * month,
            feed_id=feed_id,
        )
        for feed_id, trend in enumerate(trends)
        for month in range(1, 9)
    ]
    clusters = [
        row[-1]
        for row in collect_sorted_rows(
            learned.cluster_feeds(spark, tables(price_history=rows))
        )
    ]
    assert (
        len(set(zip(trends, clusters, strict=True)))
        == len(set(trends))
        == len(set(clusters))
    )


def test_page_classifier_is_accurate_without_label_leakage(spark, sample_dir, out_dir):
    pages = read_table(spark, sample_dir, "report_pages")
    labels = read_table(spark, sample_dir, "page_labels")
    result = page_kinds.classify_report_pages(pages, labels, MARCH, out_dir)
    holdout_pdf = result.filter("held_out and label is not null").toPandas()
    assert (
        len(holdout_pdf) >= 100
        and (holdout_pdf.label == holdout_pdf.predicted).mean() > 0.93
    )

    train_labels = labels.join(
        pages.filter(F.col("run_date") < MARCH), "capture_id", "left_semi"
    )
    assert_rows(
        page_kinds.classify_report_pages(pages, train_labels, MARCH).drop("label"),
        collect_sorted_rows(result.drop("label")),
    )


@pytest.mark.parametrize(
    "labels, kind", [([], "other"), ([{"capture_id": 1, "kind": "weekly"}], "weekly")]
)
def test_page_classifier_handles_zero_or_one_training_label(
    spark, tables, labels, kind
):
    data_dir = tables(
        report_pages=[b.capture(1, "one"), b.capture(2, "")], page_labels=labels
    )
    assert_rows(
        learned.classify_report_pages(spark, data_dir).select("predicted"),
        [(kind,)] * 2,
    )


def test_recovers_prices_from_reworded_pages(spark, sample_dir):
    pages = read_table(spark, sample_dir, "report_pages")
    reworded_html = F.regexp_replace(
        "html", "(?i)settlement price of|average value of", "figure fixed at"
    )
    reworded_pages = pages.withColumn(
        "html",
        F.when(F.col("run_date") >= MARCH, reworded_html).otherwise(F.col("html")),
    )
    expected = dict(
        collect_sorted_rows(
            stated("first_price_match", sample_dir), "capture_id", "cents"
        )
    )
    result = (
        reworded_prices.recover_reworded_prices(reworded_pages, MARCH)
        .filter("held_out")
        .collect()
    )
    matches = [
        row.cents == expected[row.capture_id]
        for row in result
        if row.capture_id in expected
    ]
    assert all(row.phrase_cents is None for row in result)
    assert len(matches) >= 50 and sum(matches) >= 0.95 * len(matches)


def test_fee_is_not_extracted_as_price(spark, sample_dir):
    fee_only = b.capture(
        -1,
        b.page(
            b.paragraphs(
                "Talks go on.", "Barges add a handling fee of $0.04 per gallon."
            )
        ),
    )
    pages = read_table(spark, sample_dir, "report_pages").union(
        b.make_dataframe(spark, "report_pages", [fee_only])
    )
    assert_rows(
        reworded_prices.recover_reworded_prices(pages, MARCH)
        .filter("capture_id = -1")
        .select("cents"),
        [(None,)],
    )


@pytest.mark.parametrize(
    "damage, least_share", [("renamed and moved", 0.95), ("missing", 0.8)]
)
def test_infers_price_column_when_headers_are_corrupted(
    spark, sample_dir, damage, least_share
):
    sheets = read_table(spark, sample_dir, "archived_sheets")
    cells = read_table(spark, sample_dir, "sheet_cells")
    should_corrupt = F.col("sheet_id") % 4 == 0
    is_header = ~F.col("text").rlike("[0-9]")
    if damage == "missing":
        corrupted_cells = cells.filter(~(should_corrupt & is_header))
    else:
        renamed_text = F.regexp_replace(F.upper("text"), "MARKET|TYPE", "Item")
        shifted_cells = cells.filter(should_corrupt).withColumns(
            {"text": renamed_text, "row_idx": F.col("row_idx") + 30}
        )
        corrupted_cells = shifted_cells.union(cells.filter(~should_corrupt))
    layouts = stated("locate_price_column", sample_dir)
    expected = dict(
        collect_sorted_rows(layouts.filter(layouts["usable"]), "sheet_id", "price_col")
    )
    result = [
        row
        for row in sheet_layouts.infer_sheet_layouts(sheets, corrupted_cells, SEPTEMBER)
        .filter(should_corrupt)
        .collect()
        if row.sheet_id in expected
    ]
    assert len(result) >= 20 and all(row.rule_col is None for row in result)
    assert sum(
        row.price_col == expected[row.sheet_id] for row in result
    ) >= least_share * len(result)


@pytest.mark.parametrize(
    "job",
    [
        learned.forecast_daily_price,
        learned.predict_contract_price,
        learned.score_entry_errors,
    ],
)
def test_models_handle_constant_prices(spark, tables, job):
    days = [date(2023, month, 1) for month in range(1, 12)]
    rows = [
        b.price_entry(
            day.month * 10 + ordinal,
            day,
            300.0,
            ordinal,
            reference_date=f"{day:%Y%m%d}",
        )
        for day in days
        for ordinal in (0, 4)
    ]
    predictions = {
        round(row[-1], 6) for row in job(spark, tables(price_history=rows)).collect()
    }
    assert predictions == {0.0 if job is learned.score_entry_errors else 300.0}


def test_recovered_price_must_be_plausible_and_per_gallon(spark, sample_dir):
    amounts = {
        "345 cents per gallon": 345.0,
        "USD 3.45 per gallon": 345.0,
        "$3.45/gal": 345.0,
        "$4.10 per kilogram": None,
        "$1,010 per metric ton": None,
        "$34.50 per gallon": None,
    }
    price_pattern = re.compile(r"settlement price of \$[0-9.]+ per gallon")
    template_html = next(
        row["html"]
        for row in b.load_rows(sample_dir, "report_pages")
        if price_pattern.search(row["html"] or "")
    )
    new_captures = [
        b.capture(-n, price_pattern.sub(f"figure fixed at {amount}", template_html))
        for n, amount in enumerate(amounts, 1)
    ]
    pages = read_table(spark, sample_dir, "report_pages").union(
        b.make_dataframe(spark, "report_pages", new_captures)
    )
    result = reworded_prices.recover_reworded_prices(pages, MARCH).filter(
        "capture_id between -9 and -1"
    )
    assert_rows(
        result.selectExpr("-capture_id as place", "cents"),
        enumerate(amounts.values(), 1),
    )
