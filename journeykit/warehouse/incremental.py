"""Incremental loads that append to or upsert into stored facts."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from journeykit.functions.dates import DEFAULT_CALENDAR, Calendar
from journeykit.operators.dedupe import drop_copies, keep_last
from journeykit.runtime import run_concurrently
from journeykit.sources.keyed_tables import DEFAULT_BUCKETS, KeyedTable
from journeykit.sources.schemas import (
    EXTRACT_SCHEMAS,
    INT,
    TEXT,
    TIMESTAMP,
    extend_schema,
    only,
)
from journeykit.sources.tables import Table
from journeykit.warehouse import facts
from journeykit.warehouse.schema import FACT_SCHEMAS, LEAD_COLUMNS, TOUCH_COLUMNS
from journeykit.warehouse.star import ExtractStar

LEAD_STATE_SCHEMA = only(
    FACT_SCHEMAS["fact_leads"],
    "prospect_id",
    "record_no",
    "created_date_key",
    "max_stage_key",
    "converted_flag",
    "enrollment_date_key",
    "commission_inr",
)


class FactHistory:
    """Append-only lead and touch tables, with each row tagged by the load that inserted it.

    A subset of columns may be stored, but it must include ``lead_key``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        lead_columns: Sequence[str] = LEAD_COLUMNS,
        touch_columns: Sequence[str] = TOUCH_COLUMNS,
    ):
        self.lead_columns = lead_columns
        self.touch_columns = ("lead_key", *touch_columns)
        lead_schema = only(
            FACT_SCHEMAS["fact_leads"], *facts.LEAD_KEY, *self.lead_columns
        )
        touch_schema = only(
            FACT_SCHEMAS["fact_touchpoints"], *facts.TOUCH_KEY, *self.touch_columns
        )
        self.leads = Table(
            spark, f"{path}/fact_leads", extend_schema(lead_schema, load_no=INT)
        )
        self.touches = Table(
            spark,
            f"{path}/fact_touchpoints",
            extend_schema(touch_schema, received_at=TIMESTAMP, load_no=INT),
        )

    def append_new(self, source: ExtractStar) -> None:
        """Append leads and touches that are not yet stored, including previously orphaned touches."""
        # Touches are written last. If the load fails between the two writes, a retry reuses the
        # same load number and appends only the missing rows.
        load_no = lit(self.touches.version + 1)
        leads = source.leads(*self.lead_columns)
        new_leads = leads.join(self.leads.read(), "prospect_id", "left_anti")
        self.leads.append(new_leads.withColumn("load_no", load_no))

        stored_keys = self.leads.read().select("prospect_id", "lead_key")
        keyed_leads = source.leads().join(stored_keys, "prospect_id")
        touches = source.touches_of(keyed_leads, "received_at", *self.touch_columns)
        new_touches = touches.join(
            self.touches.read(), list(facts.TOUCH_KEY), "left_anti"
        )
        self.touches.append(new_touches.withColumn("load_no", load_no))


class CurrentLeads:
    """Stores the latest valid record per prospect, reflecting stage changes and enrollments."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        calendar: Calendar = DEFAULT_CALENDAR,
        buckets: int = DEFAULT_BUCKETS,
    ):
        self.spark = spark
        self.calendar = calendar
        keep_latest = partial(keep_last, key=facts.LEAD_KEY)
        rejected_schema = extend_schema(EXTRACT_SCHEMAS["crm_leads"], reason=TEXT)
        keyed_table = partial(KeyedTable, spark, buckets=buckets)
        self.table = keyed_table(
            f"{path}/current_leads", LEAD_STATE_SCHEMA, keep_latest, facts.LEAD_KEY
        )
        self.quarantine = keyed_table(
            f"{path}/quarantine", rejected_schema, drop_copies, ["record_no"]
        )

    def upsert(self, crm_leads: DataFrame) -> None:
        """Upsert a batch of CRM rows. The highest record number wins, so replays are idempotent."""
        validated = facts.validate_leads(
            facts.with_lead_dates(crm_leads, self.calendar)
        ).withColumn("reason", expr("if(prospect_id IS NULL, 'missing_key', reason)"))
        run_concurrently(
            self.spark,
            lambda: self.table.upsert(facts.accepted(validated)),
            lambda: self.quarantine.upsert(validated.filter("reason IS NOT NULL")),
        )

    def changes_since(self, version: int) -> DataFrame:
        """Return current leads with their stage at ``version`` and the merge action since then."""
        prior = self.table.read(as_of=version).selectExpr(
            "prospect_id", "record_no AS prior_no", "max_stage_key AS prior_stage"
        )
        action = expr("""CASE WHEN prior_no IS NULL THEN 'inserted'
                    WHEN prior_no = record_no THEN 'unchanged'
                    ELSE 'updated' END""")
        current = self.table.read().join(prior, "prospect_id", "left")
        return current.withColumn("merge_action", action).drop("prior_no")
