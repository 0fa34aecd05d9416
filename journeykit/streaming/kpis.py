"""Daily channel KPIs, updated incrementally from the lead and spend streams."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from journeykit.functions.dates import date_key
from journeykit.marts import kpis
from journeykit.runtime import run_concurrently
from journeykit.sources.keyed_tables import DEFAULT_BUCKETS
from journeykit.sources.schemas import (
    DOUBLE,
    INT,
    LONG,
    MONEY,
    TEXT,
    extend_schema,
    only,
    schema,
)
from journeykit.sources.tables import Table
from journeykit.streaming.first_records import FirstRecordTable
from journeykit.streaming.job import StreamJob
from journeykit.warehouse import facts
from journeykit.warehouse.schema import FACT_SCHEMAS
from journeykit.warehouse.star import ExtractStar

# Records are stored as validated on arrival, so a retraction exactly reverses a record's original
# contribution, even if the channel rules or the campaigns have changed since.
_VALIDATION_FIELDS = {"record_no": LONG, "reason": TEXT}
_LEAD_SCHEMA = extend_schema(
    only(FACT_SCHEMAS["fact_leads"], "prospect_id", *kpis.LEAD_COLUMNS),
    **_VALIDATION_FIELDS,
)
_SPEND_SCHEMA = extend_schema(
    only(FACT_SCHEMAS["fact_spend"], "campaign_id", *kpis.SPEND_COLUMNS),
    spend_date=TEXT,
    **_VALIDATION_FIELDS,
)
_MART_SCHEMA = schema(
    date_key=INT,
    channel_name=TEXT,
    impressions=LONG,
    clicks=LONG,
    spend_inr=MONEY,
    leads_generated=LONG,
    enrollments=LONG,
    revenue_inr=MONEY,
    cpl_inr=DOUBLE,
    cac_inr=DOUBLE,
    roas=DOUBLE,
    fact_rows=LONG,
)


class DailyChannelKpis(StreamJob):
    """Updates the KPI mart by adding each batch's records and retracting those they supersede.

    The mart has at most one row per calendar day and channel. ``fact_rows`` counts the underlying
    lead and spend rows, which distinguishes a day with zero totals from one with no facts left.
    """

    inputs = ("crm_leads", "ad_spend")

    def __init__(self, static: ExtractStar, path: str, buckets: int = DEFAULT_BUCKETS):
        super().__init__(static, path)
        self.leads = FirstRecordTable(
            self.spark, f"{path}/leads", _LEAD_SCHEMA, facts.LEAD_KEY, buckets
        )
        self.spend = FirstRecordTable(
            self.spark, f"{path}/spend", _SPEND_SCHEMA, facts.SPEND_KEY, buckets
        )
        self.mart = Table(self.spark, f"{path}/mart", _MART_SCHEMA)

    def apply(self, batch: Mapping[str, DataFrame], batch_no: int) -> None:
        calendar = self.static.calendar
        dated = facts.with_lead_dates(batch["crm_leads"], calendar)
        leads = self.static.rules.with_channel(facts.validate_leads(dated))
        spend = facts.validate_spend(batch["ad_spend"], self.static.campaigns, calendar)
        run_concurrently(
            self.spark,
            lambda: self.mart.replace(
                self._revised_mart(leads, spend, batch_no), batch_no
            ),
            lambda: self.leads.upsert(leads, batch_no),
            lambda: self.spend.upsert(spend, batch_no),
        )

    def read(self) -> DataFrame:
        return self.mart.read().drop("fact_rows")

    def _revised_mart(
        self, leads: DataFrame, spend: DataFrame, batch_no: int
    ) -> DataFrame:
        changes = kpis.union_leads_and_spend(
            facts.accepted(self.leads.changes(leads, batch_no)).select(
                "sign", *kpis.LEAD_COLUMNS
            ),
            facts.accepted(self.spend.changes(spend, batch_no)).select(
                "sign", *kpis.SPEND_COLUMNS
            ),
        ).withColumns({"date_key": date_key("full_date"), "fact_rows": lit(1)})
        return (
            self.mart.read(batch_no - 1)
            .withColumn("sign", lit(1))
            .unionByName(changes, allowMissingColumns=True)
            .groupBy("date_key", "channel_name")
            .agg(
                *kpis.measure_totals("sign"), expr("sum(sign * fact_rows) AS fact_rows")
            )
            .filter("fact_rows > 0")
            .select("*", *kpis.unit_costs())
        )
