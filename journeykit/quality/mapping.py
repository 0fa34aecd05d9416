"""Validate the manually maintained channel rules and check the campaign master against them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from journeykit.quality.extract_checks import explode_findings
from journeykit.warehouse.channels import FALLBACK_CHANNEL, ChannelRules, is_usable_rule

BLOCKING_FINDINGS = ("unknown_platform", "no_fallback")
MOST_NAMED_IN_ERROR = 50


class MappingError(ValueError):
    """Raised when the channel rules do not cover all campaigns or have no fallback."""


def validate_channel_mapping(
    channel_map: DataFrame, campaign_master: DataFrame, strict: bool = False
) -> DataFrame:
    """Return one row per ``finding`` and ``record_no``, with the offending value in ``subject``.

    With ``strict``, an unknown platform or a missing fallback raises :class:`MappingError`.
    """
    rules = ChannelRules(channel_map)
    unusable_df = channel_map.filter(~is_usable_rule()).selectExpr(
        "'unusable_rule' AS finding", "record_no", "source_raw AS subject"
    )

    comparison_df = rules.channels.attach(
        rules.sources.attach(rules.usable, "channel_name AS first_channel"),
        "channel_group AS first_group",
        "is_paid AS first_paid",
    )
    conflict_conditions = {
        "source_conflict": "channel_name <> first_channel",
        "channel_conflict": "channel_group <> first_group OR is_paid <> first_paid",
    }
    conflicts_df = explode_findings(
        comparison_df, conflict_conditions, "finding"
    ).select("finding", "record_no", "source_raw")

    platforms_df = campaign_master.selectExpr("record_no", "platform AS channel_name")
    unknown_platforms_df = (
        rules.channels.attach(platforms_df, how="left_anti")
        .selectExpr("'unknown_platform'", "record_no", "channel_name")
        .distinct()
    )
    no_fallback_df = (
        rules.usable.selectExpr(
            f"count_if(channel_name = '{FALLBACK_CHANNEL}') AS fallbacks"
        )
        .filter("fallbacks = 0")
        .selectExpr("'no_fallback'", "0L", f"'{FALLBACK_CHANNEL}'")
    )

    findings_df = (
        unusable_df.union(conflicts_df)
        .union(unknown_platforms_df)
        .union(no_fallback_df)
    )
    if strict:
        _raise_if_blocking(findings_df)
    return findings_df


def _raise_if_blocking(findings_df: DataFrame) -> None:
    blocking_df = findings_df.filter(col("finding").isin(*BLOCKING_FINDINGS)).drop(
        "record_no"
    )
    reported_rows = (
        blocking_df.distinct().orderBy("finding", "subject").take(MOST_NAMED_IN_ERROR)
    )
    if reported_rows:
        message = "; ".join(
            f"{finding}: {subject!r}" for finding, subject in reported_rows
        )
        omitted_count = blocking_df.distinct().count() - len(reported_rows)
        raise MappingError(
            f"{message}; and {omitted_count} more" if omitted_count else message
        )
