"""Channel credit under the four attribution models, updated from the touch and lead streams."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import DecimalType

from journeykit.attribution.credit import (
    MODELS,
    with_position_flags,
    round_credit,
    sum_credit,
)
from journeykit.runtime import run_concurrently
from journeykit.sources.keyed_tables import DEFAULT_BUCKETS
from journeykit.sources.schemas import COMMISSION, INT, LONG, TEXT, schema
from journeykit.sources.tables import Table
from journeykit.streaming.first_records import FirstRecordTable
from journeykit.streaming.job import StreamJob
from journeykit.streaming.journeys import JourneyLegs
from journeykit.warehouse import facts
from journeykit.warehouse.star import ExtractStar

_CREDITS = [
    (model, measure) for model in MODELS for measure in ("enrollments", "revenue")
]
_OUTCOME_SCHEMA = schema(
    prospect_id=TEXT,
    record_no=LONG,
    converted_flag=INT,
    commission_inr=COMMISSION,
    reason=TEXT,
)
# Totals are stored unrounded at scale 8 (millionths of 0.01), so retractions cancel exactly.
_TOTALS_SCHEMA = schema(
    channel_name=TEXT,
    touches=LONG,
    **{f"{model}_{measure}": DecimalType(26, 8) for model, measure in _CREDITS},
)


class ChannelAttribution(StreamJob):
    """Retracts the old credit and adds the new credit for each journey that a batch changes.

    Touches are retained in state indefinitely, and are credited once their lead arrives.
    """

    inputs = ("touchpoints", "crm_leads")

    def __init__(self, static: ExtractStar, path: str, buckets: int = DEFAULT_BUCKETS):
        super().__init__(static, path)
        self.legs = JourneyLegs(static, path, buckets)
        self.leads = FirstRecordTable(
            self.spark, f"{path}/leads", _OUTCOME_SCHEMA, facts.LEAD_KEY, buckets
        )
        self.totals = Table(self.spark, f"{path}/totals", _TOTALS_SCHEMA)

    def apply(self, batch: Mapping[str, DataFrame], batch_no: int) -> None:
        touchpoints = batch["touchpoints"]
        crm_leads = batch["crm_leads"]
        validated = facts.validate_leads(
            facts.with_lead_dates(crm_leads, self.static.calendar)
        )
        run_concurrently(
            self.spark,
            lambda: self.legs.apply(touchpoints, batch_no),
            lambda: self.leads.upsert(validated, batch_no),
        )

        prospects = touchpoints.select("prospect_id").union(
            crm_leads.select("prospect_id")
        )
        measure_columns = _TOTALS_SCHEMA.names[1:]
        retractions = self._credit(prospects, batch_no - 1).selectExpr(
            "channel_name", *[f"-{name}" for name in measure_columns]
        )
        totals = (
            self.totals.read(batch_no - 1)
            .union(retractions)
            .union(self._credit(prospects, batch_no))
            .groupBy("channel_name")
            .agg(*[expr(f"sum({name}) AS {name}") for name in measure_columns])
        )
        self.totals.replace(totals.filter("touches > 0"), batch_no)

    def read(self) -> DataFrame:
        return self.totals.read().select(
            "channel_name", *[round_credit(*credit) for credit in _CREDITS]
        )

    def _credit(self, prospects: DataFrame, as_of: int) -> DataFrame:
        """Compute per-channel credit for the journeys of ``prospects`` after batch ``as_of``."""
        legs = (
            self.legs.of(prospects, as_of)
            .groupBy("prospect_id", "channel_name")
            .agg(
                expr("sum(touches) AS touches"),
                expr("min(first_seq) AS first_seq"),
                expr("max(last_seq) AS last_seq"),
            )
        )
        leads = facts.accepted(self.leads.read(as_of, matching=prospects))
        flagged_legs = with_position_flags(legs).join(leads, "prospect_id")
        credit = sum_credit(
            flagged_legs, ["channel_name"], expr("sum(touches) AS touches")
        )
        return credit.to(_TOTALS_SCHEMA)
