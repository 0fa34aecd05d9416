"""Spark SQL interface to the warehouse.

The five analytical views reference the warehouse tables by name. Spark resolves those names on
every read, so the views are defined once and reflect each new load. Each view returns the same
rows as its corresponding report, with the same rounding and weights. Journeys are grouped and
joined by ``lead_key``, which identifies the same lead as ``prospect_id`` in far fewer bytes.
"""

from pyspark.sql import DataFrame

from journeykit.attribution.credit import (
    MODELS,
    WEIGHT_EXPRESSIONS,
    WEIGHT_SCALE,
    credit_sum_expressions,
)
from journeykit.functions.numbers import round_money_sql, ratio_sql
from journeykit.marts.cohorts import MATURITY_DAYS
from journeykit.marts.funnel import STAGE_LABELS
from journeykit.operators.segments import SEGMENT_BITS
from journeykit.warehouse.schema import TABLE_SCHEMAS
from journeykit.warehouse.store import Warehouse

# Report name -> view name. The report name is also registered as an alias for the view.
VIEW_NAMES = {
    "daily_channel_kpis": "v_daily_channel_kpis",
    "funnel_stage_conversion": "v_funnel_stage_conversion",
    "weekly_cohorts": "v_cohort_lead_to_enrollment",
    "touch_weights": "v_touchpoint_weights",
    "channel_attribution": "v_channel_attribution_comparison",
}


class WarehouseSql:
    """Register a warehouse's tables and analytical views as temp views in its Spark session.

    Loads made through ``warehouse`` are visible as soon as they are committed. :meth:`sql` also
    picks up loads committed by other applications.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self._load_no = None
        self._follow_latest_load()
        warehouse.after_commit.append(self._follow_latest_load)
        definitions = (
            _daily_kpis_sql(),
            _funnel_sql(),
            _cohorts_sql(),
            _touch_weights_sql(),
            _attribution_sql(),
        )
        for (report, view), definition in zip(
            VIEW_NAMES.items(), definitions, strict=True
        ):
            warehouse.spark.sql(f"CREATE OR REPLACE TEMP VIEW {view} AS {definition}")
            warehouse.spark.sql(
                f"CREATE OR REPLACE TEMP VIEW {report} AS SELECT * FROM {view}"
            )

    def sql(self, statement: str) -> DataFrame:
        """Run a SQL statement against the latest committed load."""
        self._follow_latest_load()
        return self.warehouse.spark.sql(statement)

    def _follow_latest_load(self) -> None:
        if (latest_version := self.warehouse.audit_log.version) != self._load_no:
            for name in TABLE_SCHEMAS:
                self.warehouse.read(name, latest_version).createOrReplaceTempView(name)
            self._load_no = latest_version


def _daily_kpis_sql() -> str:
    return f"""
        WITH activity AS (
            SELECT date_key, spend_day AS full_date, channel_name, impressions, clicks, spend_inr,
                   0 AS leads, 0 AS enrollments, NULL AS revenue_inr
            FROM fact_spend
            UNION ALL
            SELECT created_date_key, created_day, channel_name, 0, 0, NULL,
                   1, converted_flag, commission_inr
            FROM fact_leads
        ), totals AS (
            SELECT date_key, full_date, channel_name,
                   sum(impressions) AS impressions, sum(clicks) AS clicks,
                   {round_money_sql("sum(spend_inr)")} AS spend_inr,
                   sum(leads) AS leads_generated, sum(enrollments) AS enrollments,
                   {round_money_sql("sum(revenue_inr)")} AS revenue_inr
            FROM activity GROUP BY date_key, full_date, channel_name
        )
        SELECT date_key, full_date, trunc(full_date, 'week') AS week_start_date,
               trunc(full_date, 'month') AS month_start_date, channel_name, channel_group, is_paid,
               impressions, clicks, spend_inr, leads_generated, enrollments, revenue_inr,
               {ratio_sql("spend_inr", "leads_generated", 2)} AS cpl_inr,
               {ratio_sql("spend_inr", "enrollments", 2)} AS cac_inr,
               {ratio_sql("revenue_inr", "spend_inr", 4)} AS roas
        FROM totals LEFT JOIN dim_channel USING (channel_name)"""


def _funnel_sql() -> str:
    count_exprs, select_exprs = [], []
    for stage, label in enumerate(STAGE_LABELS, start=1):
        count_exprs.append(f"count_if(max_stage_key >= {stage}) AS {label}")
        select_exprs.append(f"{label} AS stage_{stage}_{label}")
        if stage > 1:
            prev_label = STAGE_LABELS[stage - 2]
            select_exprs.append(
                f"{ratio_sql(f'100 * {label}', prev_label, 2)} AS pct_{prev_label}_to_{label}"
            )
    return f"""
        WITH reached AS (
            SELECT channel_name, specialization, {", ".join(count_exprs)}
            FROM fact_leads GROUP BY channel_name, specialization
        )
        SELECT channel_name, channel_group, specialization, {", ".join(select_exprs)},
               {ratio_sql("100 * enrolled", "captured", 2)} AS overall_conversion_rate
        FROM reached LEFT JOIN dim_channel USING (channel_name)"""


def _cohorts_sql() -> str:
    return f"""
        WITH cohorts AS (
            SELECT year(created_day) AS year_num, trunc(created_day, 'week') AS week_start_date,
                   count(*) AS cohort_leads, sum(converted_flag) AS enrollments,
                   max(created_day) AS newest_day,
                   sum(datediff(enrollment_day, created_day)) AS lag_days,
                   {round_money_sql("sum(commission_inr)")} AS cohort_commission_inr
            FROM fact_leads GROUP BY ALL
        )
        SELECT year_num, week_start_date,
               if(datediff(max(newest_day) OVER (), week_start_date) >= {MATURITY_DAYS},
                  'MATURED', 'MATURING') AS cohort_status,
               cohort_leads, enrollments,
               {ratio_sql("100 * enrollments", "cohort_leads", 2)} AS conversion_rate_pct,
               {ratio_sql("lag_days", "enrollments", 1)} AS avg_days_to_enroll,
               cohort_commission_inr,
               {ratio_sql("cohort_commission_inr", "cohort_leads", 2)} AS rev_per_lead_inr
        FROM cohorts"""


def _touch_weights_sql() -> str:
    """Build the touch weights query, joining by segment to avoid skew from very long journeys."""
    weight_exprs = [
        f"({WEIGHT_EXPRESSIONS[model]}) / {WEIGHT_SCALE} AS weight_{name}"
        for model, name in MODELS.items()
    ]
    return f"""
        WITH segmented AS (
            SELECT *, shiftright(touch_seq, {SEGMENT_BITS}) AS segment FROM fact_touchpoints
        ), journeys AS (
            SELECT lead_key, count(*) AS total_touches, min(touch_seq) AS first_seq,
                   max(touch_seq) AS last_seq, explode(collect_set(segment)) AS segment
            FROM segmented GROUP BY lead_key
        ), placed AS (
            SELECT *, 1 AS touches, int(touch_seq = first_seq) AS opens,
                   int(touch_seq = last_seq) AS closes
            FROM segmented JOIN journeys USING (lead_key, segment)
        )
        SELECT prospect_id, touch_seq, touch_date_key, channel_name, campaign_id, total_touches,
               {", ".join(weight_exprs)}
        FROM placed"""


def _attribution_sql() -> str:
    weight_exprs = [
        f"{weight} AS {model}_weight" for model, weight in WEIGHT_EXPRESSIONS.items()
    ]
    metric_exprs = [
        f"""double(round({model}_enrollments, 2)) AS {model}_enrollments,
            {round_money_sql(f"{model}_revenue")} AS {model}_revenue,
            {ratio_sql("spend_inr", f"credit.{model}_enrollments", 2)} AS {model}_cac,
            {ratio_sql(f"credit.{model}_revenue", "spend_inr", 3)} AS {model}_roas"""
        for model in MODELS
    ]
    return f"""
        WITH legs AS (
            SELECT lead_key, channel_name, count(*) AS touches,
                   min(touch_seq) AS first_seq, max(touch_seq) AS last_seq
            FROM fact_touchpoints GROUP BY lead_key, channel_name
        ), placed AS (
            SELECT *, sum(touches) OVER journey AS total_touches,
                   int(first_seq = min(first_seq) OVER journey) AS opens,
                   int(last_seq = max(last_seq) OVER journey) AS closes
            FROM legs WINDOW journey AS (PARTITION BY lead_key)
        ), credit AS (
            SELECT channel_name, {", ".join(credit_sum_expressions())}
            FROM (SELECT lead_key, channel_name, {", ".join(weight_exprs)} FROM placed)
            JOIN (SELECT lead_key, converted_flag, commission_inr FROM fact_leads)
            USING (lead_key)
            GROUP BY channel_name
        ), spend AS (
            SELECT channel_name, {round_money_sql("sum(spend_inr)")} AS spend_inr
            FROM fact_spend GROUP BY channel_name
        )
        SELECT channel_name, channel_group, is_paid, {round_money_sql("spend_inr")} AS total_spend_inr,
               {", ".join(metric_exprs)}
        FROM credit LEFT JOIN spend USING (channel_name) LEFT JOIN dim_channel USING (channel_name)
        """
