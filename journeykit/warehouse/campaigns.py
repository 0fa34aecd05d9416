"""The campaign dimension: the campaign master joined to channels, plus two placeholder members."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit, when

from journeykit.functions.dates import parse_date
from journeykit.functions.text import UNMAPPED_CAMPAIGN, UNPAID_CAMPAIGN
from journeykit.operators.dedupe import keep_first
from journeykit.operators.lookup import Lookup
from journeykit.operators.quarantine import find_rejected_records
from journeykit.warehouse.channels import FALLBACK_CHANNEL

# IDs and names of the placeholder members for missing campaign tags and unpaid traffic.
PLACEHOLDER_CAMPAIGNS = {
    UNMAPPED_CAMPAIGN: "Unmapped / missing campaign",
    UNPAID_CAMPAIGN: "Not a paid touch",
}


def build_campaign_members(master: DataFrame, channels: Lookup) -> DataFrame:
    """Return the valid campaigns, plus any placeholder members not defined in the master."""
    placeholder_ids = master.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(PLACEHOLDER_CAMPAIGNS))).alias("campaign_id")
    )
    map_entries = ", ".join(
        f"'{campaign_id}', '{name}'"
        for campaign_id, name in PLACEHOLDER_CAMPAIGNS.items()
    )

    # Placeholders are added as ID-only rows. Their record_no is null, so deduplication prefers any
    # real record. Those that remain fail validation and are given the placeholder defaults below.
    validated = _validate(
        master.unionByName(placeholder_ids, allowMissingColumns=True), channels
    )
    is_valid = col("reason").isNull()
    members = validated.select(
        "campaign_id",
        expr(
            f"if(reason IS NULL, campaign_name, map({map_entries})[campaign_id]) AS campaign_name"
        ),
        expr(f"if(reason IS NULL, channel_name, '{FALLBACK_CHANNEL}') AS channel_name"),
        expr("if(reason IS NULL, objective, NULL) AS objective"),
        when(is_valid, parse_date("start_date")).alias("start_date"),
        when(is_valid, parse_date("end_date")).alias("end_date"),
    )
    return members.filter("campaign_name IS NOT NULL")


def find_rejected_campaigns(master: DataFrame, channels: Lookup) -> DataFrame:
    """Return the rejected master records with their platform and rejection reason."""
    return find_rejected_records(master, ["campaign_id"], _validate(master, channels))


def _validate(master: DataFrame, channels: Lookup) -> DataFrame:
    deduplicated = keep_first(master.filter("campaign_id IS NOT NULL"), ["campaign_id"])
    reason = expr("""CASE WHEN known_channel IS NULL THEN 'unknown_platform'
                WHEN campaign_name IS NULL THEN 'missing_name' END""")
    return channels.attach(
        deduplicated.withColumnRenamed("platform", "channel_name"),
        "true AS known_channel",
    ).withColumn("reason", reason)
