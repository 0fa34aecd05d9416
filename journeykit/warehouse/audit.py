"""Load audit metrics: data quality counts and totals of the stored tables."""

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from journeykit.functions.dates import date_key
from journeykit.functions.numbers import round_money
from journeykit.functions.text import UNMAPPED_CAMPAIGN, campaign_tag, strip
from journeykit.operators.dedupe import count_duplicates
from journeykit.operators.lookup import Lookup
from journeykit.sources.tables import MONTH_COLUMN
from journeykit.warehouse.channels import ChannelRules
from journeykit.warehouse.facts import TOUCH_KEY
from journeykit.warehouse.schema import (
    FACT_AMOUNTS,
    FACT_DATE_COLUMNS,
    FACT_SCHEMAS,
    FOREIGN_KEYS,
    TABLE_SCHEMAS,
    UNIQUE_KEYS,
)
from journeykit.warehouse.star import ExtractStar
from journeykit.warehouse.store import Warehouse


def unpivot_metrics(*totals: DataFrame) -> DataFrame:
    """Unpivot single-row DataFrames of counts into one (metric, value) row per column."""
    unpivoted = [df.unpivot([], df.columns, "metric", "value") for df in totals]
    return reduce(DataFrame.union, unpivoted).fillna({"value": 0})


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count as a metric named after the table."""
    return unpivot_metrics(
        *[df.selectExpr(f"count(*) AS {name}") for name, df in tables.items()]
    )


def count_crm_defects(crm_leads: DataFrame, rules: ChannelRules) -> DataFrame:
    """Return one row with counts of duplicate CRM rows and distinct records missing a campaign."""
    enriched = rules.channels.attach(rules.with_channel(crm_leads), "is_paid")
    flags = enriched.select(
        "record_no",
        "is_paid",
        (coalesce(strip("utm_campaign"), lit("")) == "").alias("is_blank"),
        (campaign_tag("utm_campaign") == UNMAPPED_CAMPAIGN).alias("is_unmapped"),
    )
    return count_duplicates(flags).selectExpr(
        "sum(copies - 1) AS exact_duplicate_rows_removed",
        "count_if(is_blank) AS utm_campaign_blank_filled",
        "count_if(is_unmapped AND is_paid = 1) AS paid_leads_with_missing_campaign",
    )


def count_touch_defects(
    touchpoints: DataFrame, stored: DataFrame, quarantine: DataFrame, leads: DataFrame
) -> DataFrame:
    """Return metrics for duplicate touches and for orphaned touches with no matching lead."""
    # The first record of every (prospect, touch number) key is either stored or quarantined.
    # Counting keys in those tables avoids another shuffle of the largest extract.
    rejected_keys = (
        quarantine.filter("reason <> 'repeated_key'").select(*TOUCH_KEY).distinct()
    )
    count_deltas = (
        touchpoints.selectExpr("1 AS surplus")
        .union(stored.selectExpr("-1"))
        .union(rejected_keys.selectExpr("-1"))
    )
    orphans = (
        rejected_keys.groupBy("prospect_id")
        .agg(expr("count(*) AS pairs"))
        .join(leads, "prospect_id", "left_anti")
    )
    return unpivot_metrics(
        count_deltas.selectExpr("sum(surplus) AS touchpoints_duplicate_rows_removed"),
        orphans.selectExpr("sum(pairs) AS touchpoints_orphaned_prospect_id"),
    )


def compute_load_metrics(
    source: ExtractStar, warehouse: Warehouse, load_no: int
) -> DataFrame:
    """Compute a load's audit metrics. Its fact and quarantine tables must already be written."""
    tables = {name: warehouse.read(name, load_no) for name in TABLE_SCHEMAS}
    lead_metrics = unpivot_metrics(
        count_crm_defects(source.extracts["crm_leads"], source.rules)
    )
    touch_metrics = count_touch_defects(
        source.extracts["touchpoints"],
        tables["fact_touchpoints"],
        warehouse.quarantined("touchpoints", load_no),
        tables["fact_leads"],
    )
    return lead_metrics.union(touch_metrics).union(count_table_rows(tables))


def compute_fact_totals(warehouse: Warehouse) -> DataFrame:
    """Return each committed fact table's row count, total amount and orphaned row count."""

    def read_parent_keys(column: str, parent: str) -> DataFrame:
        (key,) = UNIQUE_KEYS[parent][0]
        return warehouse.read(parent).selectExpr(
            f"{key} AS {column}", f"{key} AS parent_{column}"
        )

    def build_orphan_condition(columns: list[str]) -> str:
        return (
            " OR ".join(f"NOT {name} <=> parent_{name}" for name in columns) or "false"
        )

    def compute_totals(fact: str) -> DataFrame:
        df = warehouse.read(fact)
        parents = FOREIGN_KEYS[fact]
        fact_keys = [column for column in parents if parents[column] in FACT_SCHEMAS]
        dimension_keys = [column for column in parents if column not in fact_keys]
        for column in dimension_keys:
            dimension = Lookup.of(read_parent_keys(column, parents[column]), column)
            df = dimension.attach(df, f"parent_{column}")
        # Aggregate before joining to another fact table, so the join has one row per key.
        aggregated = df.groupBy(*fact_keys).agg(
            expr("count(*) AS size"),
            expr(f"sum({FACT_AMOUNTS[fact]}) AS amount"),
            expr(f"count_if({build_orphan_condition(dimension_keys)}) AS dangling"),
        )
        for column in fact_keys:
            aggregated = aggregated.join(
                read_parent_keys(column, parents[column]), column, "left"
            )
        return aggregated.agg(
            lit(fact).alias("table_name"),
            expr("coalesce(sum(size), 0) AS row_count"),
            round_money("sum(amount)").alias("amount_inr"),
            expr(
                f"coalesce(sum(if({build_orphan_condition(fact_keys)}, size, dangling)), 0) AS dangling_rows"
            ),
        )

    return reduce(DataFrame.union, map(compute_totals, FACT_SCHEMAS))


def compute_date_range_totals(
    warehouse: Warehouse, start_date: date, end_date: date
) -> DataFrame:
    """Return row counts and amounts per fact table, month and channel in an inclusive date range."""

    def compute_totals(fact: str) -> DataFrame:
        df = warehouse.read_days(fact, start_date, end_date)
        return df.groupBy(
            lit(fact).alias("table_name"), MONTH_COLUMN, "channel_name"
        ).agg(
            expr("count(*) AS row_count"),
            date_key(f"min({FACT_DATE_COLUMNS[fact]})").alias("first_date_key"),
            date_key(f"max({FACT_DATE_COLUMNS[fact]})").alias("last_date_key"),
            round_money(f"sum({FACT_AMOUNTS[fact]})").alias("amount_inr"),
        )

    return reduce(DataFrame.union, map(compute_totals, FACT_SCHEMAS))
