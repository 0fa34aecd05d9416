"""Full refresh of the warehouse from the raw extracts."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from journeykit.operators.constraints import ConstraintError, enforce_constraints
from journeykit.operators.quarantine import LAST_RECORD_NO, find_rejected_from_stored
from journeykit.runtime import (
    run_concurrently,
    create_local_df,
    releasing_snapshots,
    snapshot,
)
from journeykit.sources.extracts import ExtractFolder, Extracts
from journeykit.warehouse import audit, facts
from journeykit.warehouse.schema import FACT_SCHEMAS, LEAD_COLUMNS, TOUCH_COLUMNS
from journeykit.warehouse.star import ExtractStar
from journeykit.warehouse.store import Warehouse, create_scratch_warehouse

LOADED_EXTRACTS = (
    "crm_leads",
    "lead_profiles",
    "touchpoints",
    "ad_spend",
    "campaign_master",
    "channel_map",
)
FACT_EXTRACTS = ("crm_leads", "touchpoints", "ad_spend")

# Records quarantined for these reasons are not malformed, so they do not fail a strict load.
NON_BLOCKING_REASONS = ("repeated_key", "orphan", "unknown_campaign")

log = logging.getLogger(__name__)


class LoadFailed(RuntimeError):
    """Raised when a load fails before committing. Readers still see the last committed facts."""


class WarehouseLoad:
    """Runs one full refresh: merge the dimensions, replace the facts, check constraints, commit.

    A load can safely fail at any point. To recover, run a new load.

    Invalid records are quarantined; with ``strict`` they also fail the load. For ``exact_keys``
    see :class:`~journeykit.warehouse.channels.ChannelRules`.
    """

    def __init__(
        self,
        extracts: Extracts,
        warehouse: Warehouse,
        strict: bool = False,
        exact_keys: bool = False,
    ):
        self.spark = warehouse.spark
        self.strict = strict
        self.warehouse = warehouse
        self.source = ExtractStar(extracts, warehouse.calendar, exact_keys)
        target_tables = [
            *map(warehouse.table, FACT_SCHEMAS),
            *map(warehouse.quarantine, FACT_EXTRACTS),
        ]
        self.load_no = 1 + max(table.version for table in target_tables)

    def run(self) -> DataFrame:
        """Run the load and return the audit log, or record the failure and raise."""
        self.source.extracts.verify(LOADED_EXTRACTS)
        try:
            self._write()
            self.commit()
        except Exception as error:
            failures = self.warehouse.failed_loads
            failures.append(
                create_local_df(
                    self.spark, [(self.load_no, repr(error))], failures.schema
                )
            )
            raise LoadFailed(f"Load {self.load_no} failed: {error}") from error
        log.info("Load %d of %s is committed", self.load_no, self.warehouse.path)
        for callback in self.warehouse.after_commit:
            callback()
        return self.warehouse.audit_log.read()

    def rehearse(self) -> DataFrame:
        """Write the tables without committing and return the constraint violation report."""
        self.source.extracts.verify(LOADED_EXTRACTS)
        self._write()
        return self.warehouse.violations(self.load_no)

    def merge_dimensions(self) -> DataFrame:
        """Merge all dimensions and return the cleaned prospects used for the course dimension."""

        def merge_courses() -> DataFrame:
            columns = ("reason", LAST_RECORD_NO, *_source_columns(LEAD_COLUMNS))
            prospects = snapshot(self.source.prospects(*columns))
            self.warehouse.merge_courses(prospects)
            return prospects

        def merge_channels_and_campaigns() -> None:
            self.warehouse.merge_channels(self.source.rules)
            self.warehouse.merge_campaigns(self.source.extracts["campaign_master"])

        return run_concurrently(
            self.spark,
            merge_courses,
            merge_channels_and_campaigns,
            self.warehouse.set_up,
        )[0]

    def replace_leads(self, prospects: DataFrame) -> None:
        keyed_leads = self.warehouse.courses.attach(
            self._keyed(facts.accepted(prospects)), "course_key"
        )
        leads = keyed_leads.withColumnRenamed("channel_key", "source_channel_key")
        rejected = find_rejected_from_stored(
            self.source.extracts["crm_leads"], facts.LEAD_KEY, prospects
        )
        self._replace("fact_leads", leads, "crm_leads", rejected)

    def replace_touches(self) -> None:
        leads = self.warehouse.read("fact_leads", self.load_no).select(
            "prospect_id", "lead_key"
        )
        columns = ("lead_key", *_source_columns(TOUCH_COLUMNS))
        touches, rejected = self.source.split_touches(leads, *columns)
        self._replace("fact_touchpoints", self._keyed(touches), "touchpoints", rejected)

    def replace_spend(self) -> None:
        campaigns = self.warehouse.campaigns
        keyed_spend = campaigns.attach(
            self.source.validated_spend(campaigns), "campaign_key"
        )
        columns = (
            "reason",
            "record_no",
            LAST_RECORD_NO,
            *FACT_SCHEMAS["fact_spend"].names,
        )
        validated = snapshot(keyed_spend.select("spend_date", *columns))
        rejected = find_rejected_from_stored(
            self.source.extracts["ad_spend"], facts.SPEND_KEY, validated
        )
        self._replace("fact_spend", facts.accepted(validated), "ad_spend", rejected)

    def commit(self) -> None:
        """Enforce constraints, then write the audit log, which publishes the new facts."""
        _, metrics = run_concurrently(
            self.spark,
            lambda: enforce_constraints(self.warehouse.violations(self.load_no)),
            lambda: audit.compute_load_metrics(
                self.source, self.warehouse, self.load_no
            ).collect(),
        )
        audit_log = self.warehouse.audit_log
        metrics_df = create_local_df(self.spark, metrics, audit_log.schema)
        audit_log.replace(metrics_df.coalesce(1), self.load_no)

    def _write(self) -> None:
        with releasing_snapshots():
            prospects = self.merge_dimensions()
            run_concurrently(
                self.spark,
                lambda: self._replace_journeys(prospects),
                self.replace_spend,
            )

    def _replace_journeys(self, prospects: DataFrame) -> None:
        self.replace_leads(prospects)
        self.replace_touches()

    def _keyed(self, df: DataFrame) -> DataFrame:
        df = facts.with_campaign(df, self.warehouse.campaigns, "campaign_key")
        return self.warehouse.channels.attach(df, "channel_key")

    def _replace(
        self, fact: str, df: DataFrame, extract: str, rejected: DataFrame
    ) -> None:
        quarantine = self.warehouse.quarantine(extract)
        run_concurrently(
            self.spark,
            lambda: self.warehouse.table(fact).replace(df, self.load_no),
            lambda: quarantine.replace(rejected, self.load_no),
        )
        if self.strict:
            invalid_count = (
                quarantine.read()
                .filter(~col("reason").isin(*NON_BLOCKING_REASONS))
                .count()
            )
            if invalid_count:
                raise ConstraintError(
                    f"{invalid_count} invalid records are in {quarantine.path}"
                )


def load_scratch_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Load the extracts in ``data_dir`` into a warehouse in the shared scratch folder and return it."""
    warehouse = create_scratch_warehouse(spark)
    WarehouseLoad(ExtractFolder(spark, data_dir), warehouse).run()
    return warehouse


def _source_columns(natural_columns: list[str]) -> list[str]:
    # Campaigns are looked up in the stored dimension, which retains those removed from the master.
    return [
        "utm_campaign" if name == "campaign_id" else name for name in natural_columns
    ]
