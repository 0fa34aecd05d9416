"""Streaming load of the lead fact table."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from journeykit.operators.dedupe import keep_last
from journeykit.operators.quarantine import find_rejected_records
from journeykit.runtime import run_concurrently
from journeykit.sources.keyed_tables import DEFAULT_BUCKETS, KeyedTable
from journeykit.sources.schemas import EXTRACT_SCHEMAS, INT, LONG, TEXT, extend_schema
from journeykit.streaming.first_records import FirstRecordTable
from journeykit.streaming.job import StreamJob
from journeykit.warehouse import facts
from journeykit.warehouse.star import ExtractStar

_RAW_SCHEMA = EXTRACT_SCHEMAS["crm_leads"]
_VALIDATED_SCHEMA = extend_schema(
    _RAW_SCHEMA,
    created_date_key=INT,
    channel_name=TEXT,
    max_stage_key=INT,
    converted_flag=INT,
    enrollment_date_key=INT,
    reason=TEXT,
)


class LeadLoad(StreamJob):
    """Stores the first CRM record per prospect and exposes the valid ones as leads.

    Invalid first records are also stored, so that later records are still rejected as duplicates.
    ``quarantine`` holds every rejected record, with the same rejection reason as in a batch load.
    """

    inputs = ("crm_leads",)

    def __init__(self, static: ExtractStar, path: str, buckets: int = DEFAULT_BUCKETS):
        super().__init__(static, path)
        self.prospects = FirstRecordTable(
            self.spark, f"{path}/prospects", _VALIDATED_SCHEMA, facts.LEAD_KEY, buckets
        )
        self.quarantine = KeyedTable(
            self.spark,
            f"{path}/quarantine",
            extend_schema(_RAW_SCHEMA, reason=TEXT, batch_no=LONG),
            partial(keep_last, key=["record_no"], order="batch_no"),
            ["record_no"],
            buckets,
        )

    def apply(self, batch: Mapping[str, DataFrame], batch_no: int) -> None:
        incoming = batch["crm_leads"]

        def upsert_prospects() -> None:
            self.prospects.upsert(
                self.static.rules.with_channel(self._validate(incoming)), batch_no
            )

        def upsert_rejected() -> None:
            candidates = (
                self.prospects.rivals(incoming, batch_no)
                .select(*_RAW_SCHEMA.names)
                .union(incoming)
            )
            validated = self._validate(facts.first_records(candidates, facts.LEAD_KEY))
            rejected = find_rejected_records(candidates, facts.LEAD_KEY, validated)
            self.quarantine.upsert(
                rejected.withColumn("batch_no", lit(batch_no)), batch_no
            )

        run_concurrently(self.spark, upsert_prospects, upsert_rejected)

    def read(self) -> DataFrame:
        return facts.accepted(self.prospects.read()).select(
            "prospect_id",
            "record_no",
            "lead_number",
            "created_date_key",
            "channel_name",
            "max_stage_key",
            "converted_flag",
            "enrollment_date_key",
            "commission_inr",
        )

    def _validate(self, crm_leads: DataFrame) -> DataFrame:
        return facts.validate_leads(
            facts.with_lead_dates(crm_leads, self.static.calendar)
        )
