"""Shape of the physical plans: pruning, broadcast lookups, JVM-only expressions."""

from __future__ import annotations

import os
import re

import pytest

from tariffscope.operators import valuation as val
from tariffscope.plans import declarations, inputs, listings, prices, trends, valuation
from tests.conftest import sf_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def data_dir():
    return sf_dir("sf0.01")


def test_scans_read_only_needed_columns(spark, data_dir):
    plan = _plan(declarations.revaluation_profile(spark, data_dir))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas == ["struct<VALEUR_INITIALE:double,VALEUR:double>"]


def test_lookups_are_broadcast_and_no_python(spark, data_dir):
    for df in (
        declarations.currency_coherence(spark, data_dir),
        declarations.reclassification_audit(spark, data_dir),
        trends.declarations_cube(spark, data_dir),
    ):
        plan = _plan(df)
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert "Python" not in plan and "MapInPandas" not in plan


def test_matching_never_shuffles_declarations(spark, data_dir):
    matches = val.product_matches(inputs.declarations(spark, data_dir), inputs.table(spark, data_dir, "product_map"))
    plan = _plan(matches)
    # Only the tiny code-map lookups are aggregated; declarations flow through broadcast joins.
    assert "SortMergeJoin" not in plan
    assert plan.count("BroadcastHashJoin") >= 3


def test_valuing_never_shuffles_declarations(spark, data_dir):
    """The price table is over the broadcast limit, the stored reference prices are not."""
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "20000")
    try:
        assert os.path.getsize(f"{data_dir}/price_listings.parquet") > 20_000
        plan = _plan(valuation.valuation_rows(spark, data_dir))
    finally:
        spark.conf.set(limit, before)
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan


def test_lookups_of_aggregates_shuffle_no_declarations(spark, data_dir):
    """The declarations are over the broadcast limit, the stored aggregates are not."""
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "100000")
    assert os.path.getsize(f"{data_dir}/declarations.parquet") > 100_000
    try:
        plans = [_plan(q(spark, data_dir)) for q in (valuation.unit_value_outliers, prices.asof_valuation)]
    finally:
        spark.conf.set(limit, before)
    assert not any("SortMergeJoin" in p or "ShuffledHashJoin" in p for p in plans)


def test_top_k_is_limited_before_the_shuffle(spark, data_dir):
    assert "WindowGroupLimit" in _plan(trends.top_codes_by_month(spark, data_dir))
    rows = val.value_declarations(
        inputs.declarations(spark, data_dir),
        inputs.table(spark, data_dir, "product_map"),
        val.reference_prices(inputs.prices(spark, data_dir)),
        inputs.table(spark, data_dir, "fx_rates"),
    )
    assert "WindowGroupLimit" in _plan(val.inspection_shortlist(rows))


def test_single_shuffle_reports(spark, data_dir):
    assert _plan(declarations.revaluation_profile(spark, data_dir)).count("Exchange") == 1
    assert _plan(prices.current_prices(spark, data_dir)).count("Exchange") == 1
    assert "Window" not in _plan(valuation.reference_prices(spark, data_dir))


def test_card_extraction_deals_pages_out_over_the_shuffle_partitions(spark, data_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 300)
    try:
        plan = _plan(listings.extract_product_cards(spark, data_dir))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert re.search(r"hashpartitioning\(crawl_id#\d+L, fetch_seq#\d+, 300\)", plan)
