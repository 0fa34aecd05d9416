"""The dimension and fact interface used by all reports.

A report runs unchanged on a stored :class:`~journeykit.warehouse.store.Warehouse` or, through
:class:`ExtractStar`, directly on the raw extracts as a single lazy plan.
"""

from functools import cached_property, reduce
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from journeykit.functions.dates import DEFAULT_CALENDAR, Calendar, date_key
from journeykit.functions.text import campaign_tag
from journeykit.operators.lookup import Lookup
from journeykit.operators.quarantine import (
    last_record_no,
    find_rejected_from_stored,
    find_rejected_records,
)
from journeykit.operators.segments import (
    SEGMENT_KEY,
    join_by_segment,
    replicate_per_segment,
)
from journeykit.runtime import snapshot
from journeykit.sources.extracts import ExtractFolder, Extracts
from journeykit.warehouse import facts
from journeykit.warehouse.campaigns import build_campaign_members
from journeykit.warehouse.channels import ChannelRules


class StarSchema(Protocol):
    """Access to loaded facts by natural key. Only the requested columns are computed."""

    calendar: Calendar

    # The most compact key that identifies a touch's lead without a join.
    journey_key: str = "prospect_id"

    @property
    def channels(self) -> Lookup:
        """Lookup of ``channel_group`` and ``is_paid`` by ``channel_name``."""

    @property
    def campaigns(self) -> Lookup:
        """Lookup of name, channel, objective and flight dates by ``campaign_id``."""

    def leads(self, *columns: str) -> DataFrame:
        """Return ``prospect_id`` and ``columns`` for every loaded lead."""

    def touches(self, *columns: str) -> DataFrame:
        """Return ``prospect_id``, ``touch_seq`` and ``columns`` for every loaded touch."""

    def prospect_touches(self, *columns: str) -> DataFrame:
        """Like :meth:`touches`, but may include prospects that were not loaded as leads.

        Avoids a join on the largest table for reports that already join to leads after
        aggregating each journey.
        """

    def spend(self, *columns: str) -> DataFrame:
        """Return ``columns`` of the loaded spend, with one row per campaign and day."""


class ExtractStar(StarSchema):
    """A star schema computed lazily from the extracts, equivalent to an initial load."""

    def __init__(
        self,
        extracts: Extracts,
        calendar: Calendar = DEFAULT_CALENDAR,
        exact_keys: bool = False,
    ):
        self.extracts = extracts
        self.calendar = calendar
        self._exact_keys = exact_keys

    @cached_property
    def rules(self) -> ChannelRules:
        return ChannelRules(self.extracts["channel_map"], self._exact_keys)

    @property
    def channels(self) -> Lookup:
        return self.rules.channels

    @cached_property
    def campaigns(self) -> Lookup:
        master_df = self.extracts["campaign_master"]
        return Lookup.of(
            build_campaign_members(master_df, self.channels),
            "campaign_id",
            bounded_by=master_df,
        )

    def leads(self, *columns: str) -> DataFrame:
        valid_df = facts.accepted(self._validated_leads(*columns))
        return self._enrich(valid_df, "prospect_id", *columns)

    def prospects(self, *columns: str) -> DataFrame:
        """Like :meth:`leads`, but includes rejected leads, identified by the ``reason`` column."""
        return self._enrich(self._validated_leads(*columns), "prospect_id", *columns)

    def touches(self, *columns: str) -> DataFrame:
        return self.touches_of(self.leads(), *columns)

    def touches_of(self, leads: DataFrame, *columns: str) -> DataFrame:
        """Like :meth:`touches`, but for ``leads``, whose columns can also be selected."""
        raw_df = self.extracts["touchpoints"]
        joined_df = join_by_segment(
            self._valid_touches(*columns), leads, superset=raw_df
        )
        return self._enrich(joined_df, *facts.TOUCH_KEY, *columns)

    def prospect_touches(self, *columns: str) -> DataFrame:
        return self._enrich(self._valid_touches(*columns), *facts.TOUCH_KEY, *columns)

    def spend(self, *columns: str) -> DataFrame:
        return facts.accepted(self.validated_spend(self.campaigns)).select(*columns)

    def validated_spend(self, campaigns: Lookup) -> DataFrame:
        """Return the first record per campaign and day, validated against ``campaigns``."""
        deduped_df = facts.first_records(
            self.extracts["ad_spend"], facts.SPEND_KEY, last_record_no()
        )
        return facts.validate_spend(deduped_df, campaigns, self.calendar)

    def rejected_leads(self) -> DataFrame:
        """Return the CRM records rejected by deduplication or validation."""
        return find_rejected_records(
            self.extracts["crm_leads"], facts.LEAD_KEY, self._validated_leads()
        )

    def split_touches(
        self, leads: DataFrame, *columns: str
    ) -> tuple[DataFrame, DataFrame]:
        """Return the valid touches, as in :meth:`touches_of`, and the rejected touch records.

        The deduplication and the join with ``leads`` are materialised once and reused for both.
        """
        raw_df = self.extracts["touchpoints"]
        parsed_df = self.rules.with_rule_no(
            facts.with_touch_date(raw_df, self.calendar)
        )
        replicated_leads = replicate_per_segment(
            leads.selectExpr("*", "true AS has_lead"), raw_df
        )
        joined_df = facts.deduplicate_touches(parsed_df, last_record_no()).join(
            replicated_leads, SEGMENT_KEY, "left"
        )
        unused_columns = set(raw_df.columns) - {
            "record_no",
            "utm_campaign",
            *facts.TOUCH_KEY,
            *columns,
        }
        validated_df = snapshot(
            facts.validate_touches(joined_df).drop(
                "segment", "has_lead", *unused_columns
            )
        )
        accepted_df = self._enrich(
            _with_touch_keys(facts.accepted(validated_df)), *facts.TOUCH_KEY, *columns
        )
        return accepted_df, find_rejected_from_stored(
            raw_df, facts.TOUCH_KEY, validated_df
        )

    def rejected_spend(self, campaigns: Lookup) -> DataFrame:
        """Return spend records rejected by deduplication or validation against ``campaigns``."""
        validated_df = self.validated_spend(campaigns)
        return find_rejected_records(
            self.extracts["ad_spend"], facts.SPEND_KEY, validated_df
        )

    def quarantine(self) -> DataFrame:
        """Return all rejected fact records with their original values and ``source_table``."""
        rejected_by_source = {
            "crm_leads": self.rejected_leads(),
            "touchpoints": self.split_touches(self.leads())[1],
            "ad_spend": self.rejected_spend(self.campaigns),
        }
        return reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            [
                df.withColumn("source_table", lit(name))
                for name, df in rejected_by_source.items()
            ],
        )

    def _validated_leads(self, *columns: str) -> DataFrame:
        parsed_df = facts.with_lead_dates(self.extracts["crm_leads"], self.calendar)
        return facts.validate_leads(
            self._first_records(parsed_df, facts.LEAD_KEY, *columns)
        )

    def _valid_touches(self, *columns: str) -> DataFrame:
        parsed_df = facts.with_touch_date(self.extracts["touchpoints"], self.calendar)
        deduped_df = self._first_records(parsed_df, facts.TOUCH_KEY, *columns)
        return _with_touch_keys(deduped_df.filter("touch_day IS NOT NULL"))

    def _first_records(
        self, df: DataFrame, key: tuple[str, ...], *columns: str
    ) -> DataFrame:
        # Dates and channels are encoded as numbers for this shuffle. Without string values, Spark
        # uses hash aggregation instead of sort aggregation, roughly halving the run time.
        if "channel_name" in columns:
            df = self.rules.with_rule_no(df)
        return facts.first_records(df, key, last_record_no())

    def _enrich(self, df: DataFrame, *columns: str) -> DataFrame:
        """Select ``columns``, reading and joining only the extracts they require."""
        if set(columns) & set(facts.BEHAVIOUR_COLUMNS):
            df = facts.with_behaviour(df, self.extracts["lead_profiles"])
        if "channel_name" in columns:
            df = self.rules.with_channel_of_rule(df)
        if "campaign_id" in columns:
            df = facts.with_campaign(df, self.campaigns)
        if "campaign_tag" in columns:
            df = df.withColumn("campaign_tag", campaign_tag("utm_campaign"))
        return df.select(*columns)


def _with_touch_keys(df: DataFrame) -> DataFrame:
    key_columns = {
        "touchpoint_key": col("record_no"),
        "touch_date_key": date_key("touch_day"),
    }
    return df.withColumns(key_columns)


def open_star_schema(spark: SparkSession, data_dir: str) -> ExtractStar:
    """Return a star schema backed by the extracts in ``data_dir``."""
    return ExtractStar(ExtractFolder(spark, data_dir))
