"""Parity tests comparing Spark queries with their SQL definitions run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from custlens.queries import definitions
from custlens.queries.index import all_queries
from custlens.queries.value import NEW_BLOCKED_CODES
from tests.support import assert_matches_sql

# Together, these queries cover every operator that behaves differently on empty input.
EMPTY_INPUT_QUERIES = (
    "campaign_budget",
    "campaign_readout",
    "clv_backtest",
    "clv_scenarios",
    "customer_base_describe",
    "customer_base_upsert",
    "customer_margin",
    "export_aggregates",
    "full_refresh",
    "kpi_tiles",
    "retention_multipliers",
    "segment_migration",
    "stream_clean_lines",
    "stream_segment_summary",
    "targeting_list",
)
CASES = [
    *(("odd_shop", name) for name in definitions.list_sql_queries()),
    *(("empty_shop", name) for name in EMPTY_INPUT_QUERIES),
]


def assert_query_matches_definition(spark, name: str, data_dir: str) -> None:
    assert_matches_sql(
        all_queries()[name](spark, data_dir), definitions.get_query_sql(name), data_dir
    )


@pytest.fixture(scope="module")
def checks(request, spark, odd_shop, empty_shop):
    """Run the selected cases and return their futures, keyed by shop and query name.

    The tables are small enough to run several cases concurrently.
    """
    shops = {"odd_shop": odd_shop, "empty_shop": empty_shop}
    selected = [item for item in request.session.items if "checks" in item.fixturenames]
    cases = [
        (item.callspec.params["shop"], item.callspec.params["name"])
        for item in selected
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            (shop, name): pool.submit(
                assert_query_matches_definition, spark, name, shops[shop]
            )
            for shop, name in cases
        }


def test_template_override_is_scoped_to_its_placeholder():
    sql = definitions.expand_template("{flags lines=delivered_lines} {flags}")
    assert sql.index("transactions_feed") < sql.index("transactions_raw")


def test_rule_change_impact_uses_lines_kept_by_new_rules(spark, larger_shop):
    """Remap newly allowed and blocked stock codes so the default SQL emulates the new rules."""
    remapped_lines_sql = f"""
        SELECT * REPLACE (
            CASE WHEN stock_code = 'PADS' THEN '1' WHEN stock_code IN {NEW_BLOCKED_CODES} THEN 'POST'
            ELSE stock_code END AS stock_code
        ) FROM transactions_raw
    """
    expected_sql = """
        SELECT customer_id, total_revenue AS new_total_revenue, segment AS new_segment,
            if(segment IN ('Can''t Lose', 'At Risk', 'Need Attention') AND m_score = 5,
                projected_12m_value, 0) AS new_revenue_at_stake
        FROM {customer_clv}
    """
    impact_df = all_queries()["rule_change_impact"](spark, larger_shop).dropna(
        subset="new_segment"
    )
    actual_df = impact_df.select("customer_id", impact_df.colRegex("`new_.*`"))
    assert_matches_sql(
        actual_df,
        definitions.expand_template(expected_sql, lines=remapped_lines_sql),
        larger_shop,
    )
