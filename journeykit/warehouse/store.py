"""Warehouse storage, backed by a folder of Parquet tables."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from journeykit.functions.dates import DEFAULT_CALENDAR, Calendar
from journeykit.operators.constraints import (
    ConstraintError,
    count_check_violations,
    count_key_violations,
)
from journeykit.operators.lookup import Lookup
from journeykit.operators.merge import build_new_members
from journeykit.runtime import run_concurrently, new_scratch_folder
from journeykit.sources.schemas import (
    EXTRACT_SCHEMAS,
    LONG,
    TEXT,
    extend_schema,
    schema,
)
from journeykit.sources.tables import JsonTable, MonthlyTable, Table
from journeykit.warehouse import seeds
from journeykit.warehouse.campaigns import (
    build_campaign_members,
    find_rejected_campaigns,
)
from journeykit.warehouse.channels import ChannelRules
from journeykit.warehouse.schema import (
    CHECK_CONSTRAINTS,
    FACT_DATE_COLUMNS,
    FACT_SCHEMAS,
    KEY_CONSTRAINTS,
    TABLE_SCHEMAS,
)
from journeykit.warehouse.star import StarSchema


class Warehouse(StarSchema):
    """A stored star schema with quarantine tables and logs.

    Dimensions are append-only. Facts (partitioned by month) and their quarantine tables are
    versioned by load number. Writing the audit log for that number commits the load atomically:
    until then, readers see the complete previous load, never a mix of the two.
    """

    journey_key = "lead_key"

    def __init__(
        self, spark: SparkSession, path: str, calendar: Calendar = DEFAULT_CALENDAR
    ):
        self.spark = spark
        self.path = path
        self.calendar = calendar
        self.audit_log = JsonTable(
            spark, f"{path}/audit_log", schema(metric=TEXT, value=LONG)
        )
        self.failed_loads = JsonTable(
            spark, f"{path}/failures", schema(load_no=LONG, error=TEXT)
        )
        self.after_commit: list[Callable[[], None]] = []

    def table(self, name: str) -> Table:
        """Return a dimension or fact table with its declared schema."""
        if name in FACT_SCHEMAS:
            return MonthlyTable(
                self.spark,
                f"{self.path}/{name}",
                TABLE_SCHEMAS[name],
                FACT_DATE_COLUMNS[name],
            )
        return Table(self.spark, f"{self.path}/{name}", TABLE_SCHEMAS[name])

    def quarantine(self, extract: str) -> Table:
        """Return the quarantine table for an extract. See :meth:`quarantined`."""
        quarantine_schema = extend_schema(
            EXTRACT_SCHEMAS[extract], copies=LONG, reason=TEXT
        )
        return Table(self.spark, f"{self.path}/quarantine/{extract}", quarantine_schema)

    def read(self, name: str, load_no: int | None = None) -> DataFrame:
        """Read a dimension, or a fact table as of ``load_no`` (default: last committed load)."""
        if name not in FACT_SCHEMAS:
            return self.table(name).read()
        return self.table(name).read(as_of=load_no or self.audit_log.version)

    def read_days(self, fact_table: str, start_date: date, end_date: date) -> DataFrame:
        """Read committed facts in an inclusive date range, using month partition pruning."""
        return self.table(fact_table).between(
            start_date, end_date, self.audit_log.version
        )

    def quarantined(self, extract: str, load_no: int | None = None) -> DataFrame:
        """Read the fact records quarantined by ``load_no`` (default: last committed load)."""
        return self.quarantine(extract).read(as_of=load_no or self.audit_log.version)

    @property
    def channels(self) -> Lookup:
        return Lookup.of(self.read("dim_channel"), "channel_name")

    @property
    def campaigns(self) -> Lookup:
        return Lookup.of(self.read("dim_campaign"), "campaign_id")

    @property
    def courses(self) -> Lookup:
        return Lookup.of(self.read("dim_course"), "specialization")

    def leads(self, *columns: str) -> DataFrame:
        return self.read("fact_leads").select("prospect_id", *columns)

    def touches(self, *columns: str) -> DataFrame:
        return self.read("fact_touchpoints").select(
            "prospect_id", "touch_seq", *columns
        )

    def prospect_touches(self, *columns: str) -> DataFrame:
        return self.touches(*columns)

    def spend(self, *columns: str) -> DataFrame:
        return self.read("fact_spend").select(*columns)

    def set_up(self) -> None:
        """Idempotently seed the date and stage dimensions and verify that they are complete."""
        dates = seeds.days(self.spark, self.calendar)
        stages = seeds.build_dim_stage(self.spark)
        run_concurrently(
            self.spark,
            partial(self._seed, "dim_date", "date_key", dates, self.calendar.days),
            partial(self._seed, "dim_stage", "stage_key", stages, len(seeds.STAGES)),
        )

    def merge_channels(self, rules: ChannelRules) -> None:
        """Insert new channels from ``rules``."""
        self._insert("dim_channel", rules.channels.rows, "channel_name", "channel_key")

    def merge_courses(self, leads: DataFrame) -> None:
        """Insert new specializations from ``leads``."""
        courses = leads.select("specialization").distinct()
        self._insert("dim_course", courses, "specialization", "course_key")

    def merge_campaigns(self, master_df: DataFrame) -> None:
        """Insert new campaigns that match a stored channel and quarantine rejected records."""
        channels = self.channels
        members = channels.attach(
            build_campaign_members(master_df, channels), "channel_key"
        )
        rejected_df = find_rejected_campaigns(master_df, channels)
        run_concurrently(
            self.spark,
            lambda: self._insert(
                "dim_campaign", members, "campaign_id", "campaign_key"
            ),
            lambda: self.quarantine("campaign_master").replace(rejected_df),
        )

    def violations(self, load_no: int | None = None) -> DataFrame:
        """Count the stored rows that violate each declared constraint."""
        tables = {name: self.read(name, load_no) for name in TABLE_SCHEMAS}
        return count_key_violations(tables, KEY_CONSTRAINTS).union(
            count_check_violations(tables, CHECK_CONSTRAINTS)
        )

    def _seed(
        self, name: str, key: str, seed_df: DataFrame, expected_count: int
    ) -> None:
        table = self.table(name)
        table.append(seed_df.join(table.read(), key, "left_anti"))
        stored_count = table.read().join(seed_df, key, "left_semi").count()
        if stored_count != expected_count:
            raise ConstraintError(
                f"{name} holds {stored_count} of its rows instead of {expected_count}"
            )

    def _insert(
        self, name: str, source_df: DataFrame, natural_key: str, surrogate_key: str
    ) -> None:
        table = self.table(name)
        table.append(
            build_new_members(table.read(), source_df, natural_key, surrogate_key)
        )


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared scratch folder."""
    return Warehouse(spark, new_scratch_folder(spark, "warehouse"))
