"""Every query that SQL can state is checked against its SQL statement.

The statements run in DuckDB over the same tables; results are compared as
multisets, with a relative tolerance of 1e-9 on floating point values. Two
data folders are used: the smallest scale and the sample with odd rows
(NULLs, repeated rows, repeated keys).
"""

from __future__ import annotations

import pytest

from tariffscope.plans import declarations, invoices, jobs, models, prices, revisions, trends, valuation
from tariffscope.plans.statements import STATEMENTS
from tariffscope.streaming import jobs as streams
from tests.compare import mismatches
from tests.conftest import data_root, sf_dir

QUERIES = {
    "silver_declarations": jobs.silver_declarations,
    "silver_prices": jobs.silver_prices,
    "constraint_violations": declarations.constraint_violations,
    "declaration_quarantine": jobs.declaration_quarantine,
    "currency_coherence": declarations.currency_coherence,
    "reclassification_audit": declarations.reclassification_audit,
    "reclassification_flows": declarations.reclassification_flows,
    "revaluation_profile": declarations.revaluation_profile,
    "weight_discrepancy": declarations.weight_discrepancy,
    "revaluation_by_code": declarations.revaluation_by_code,
    "country_currency_matrix": declarations.country_currency_matrix,
    "duplicate_declaration_groups": declarations.duplicate_declaration_groups,
    "assert_positive_declared_value": declarations.assert_positive_declared_value,
    "revaluation_histogram": declarations.revaluation_histogram,
    "declaration_quality_by_month": declarations.declaration_quality_by_month,
    "price_quality_by_day": declarations.price_quality_by_day,
    "match_keys": valuation.match_keys,
    "product_matches": jobs.product_matches,
    "reference_prices": valuation.reference_prices,
    "declaration_valuation": jobs.declaration_valuation,
    "risk_by_hs_code": jobs.risk_by_hs_code,
    "daily_kpis": jobs.daily_kpis,
    "verdict_vs_revaluation": valuation.verdict_vs_revaluation,
    "inspection_shortlist": valuation.inspection_shortlist,
    "valuation_coverage": valuation.valuation_coverage,
    "ratio_by_partner": valuation.ratio_by_partner,
    "unit_value_outliers": valuation.unit_value_outliers,
    "declarations_cube": trends.declarations_cube,
    "monthly_family_trend": trends.monthly_family_trend,
    "top_codes_by_month": trends.top_codes_by_month,
    "partner_concentration": trends.partner_concentration,
    "late_filings": trends.late_filings,
    "daily_filing_spikes": trends.daily_filing_spikes,
    "price_changes": prices.price_changes,
    "price_history_intervals": prices.price_history_intervals,
    "listing_churn": prices.listing_churn,
    "current_prices": prices.current_prices,
    "cross_url_duplicates": models.cross_url_duplicates,
    "brand_share": prices.brand_share,
    "price_dispersion": prices.price_dispersion,
    "category_price_index": prices.category_price_index,
    "rolling_reference_prices": prices.rolling_reference_prices,
    "asof_valuation": prices.asof_valuation,
    "declaration_revisions_merge": revisions.declaration_revisions_merge,
    "declarations_asof_snapshot": revisions.declarations_asof_snapshot,
    "revision_lag_profile": revisions.revision_lag_profile,
    "stream_declarations_to_silver": streams.stream_declarations_to_silver,
    "declarations_incremental_silver": jobs.declarations_incremental_silver,
    "stream_daily_kpis": streams.stream_daily_kpis,
    "stream_current_prices": streams.stream_current_prices,
    "stream_declaration_revisions": streams.stream_declaration_revisions,
    "stream_valuation_alerts": streams.stream_valuation_alerts,
    "stream_duplicate_declarations": streams.stream_duplicate_declarations,
    "silver_declarations_by_month": jobs.silver_declarations_by_month,
    "bronze_to_silver": jobs.bronze_to_silver,
    "silver_to_gold": jobs.silver_to_gold,
    "declarations_sql_refresh": jobs.declarations_sql_refresh,
    "gold_marts": jobs.gold_marts,
    "reference_price_drift": prices.reference_price_drift,
    "partner_family_valuation": valuation.partner_family_valuation,
    "invoice_reconciliation": invoices.invoice_reconciliation,
    "item_matches": invoices.item_matches,
    "invoice_valuation": invoices.invoice_valuation,
    "declaration_features": jobs.declaration_features,
    "comparable_valuation": valuation.comparable_valuation,
}

# Queries whose inputs are first built as stand-in sources are compared in the
# checks that build those inputs.
CHECKED_ELSEWHERE = {"lake_refresh"}


def test_every_statement_has_a_query():
    assert set(STATEMENTS) - CHECKED_ELSEWHERE == set(QUERIES)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(set(STATEMENTS) - CHECKED_ELSEWHERE))
def test_query_matches_statement(spark, name, folder):
    data_dir = sf_dir(folder)
    assert data_root()
    problems = mismatches(QUERIES[name](spark, data_dir), data_dir, STATEMENTS[name])
    assert not problems, "\n".join(problems)
