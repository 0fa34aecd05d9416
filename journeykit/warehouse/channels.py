"""Channels and the manually maintained rules that map traffic sources to them."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, expr, lit

from journeykit.functions.text import normalize, strip
from journeykit.operators.dedupe import keep_first
from journeykit.operators.lookup import (
    BROADCAST_LIMIT_BYTES,
    Lookup,
    estimate_size_bytes,
)

# Defaults for unmapped sources, so that an unrecognised spelling never drops a lead or touch.
FALLBACK_CHANNEL = "Other"
FALLBACK_MEDIUM = "other"


def is_usable_rule() -> Column:
    """Return whether a ``channel_map`` row has a source, a channel, a group and a 0/1 paid flag."""
    is_complete = expr(
        "isnotnull(channel_name) AND isnotnull(channel_group) AND is_paid IN (0, 1)"
    )
    return coalesce(is_complete & (strip("source_raw") != ""), lit(False))


class ChannelRules:
    """The valid rules of a channel map. When rules conflict, the earliest takes precedence.

    Source matching ignores case and surrounding whitespace. With ``exact_keys``, rule keys are not
    normalised, so only those already trimmed and in lower case can match.
    """

    def __init__(self, channel_map: DataFrame, exact_keys: bool = False):
        self._bytes = estimate_size_bytes(channel_map)
        source_key = col("source_raw") if exact_keys else normalize("source_raw")
        self.usable = channel_map.filter(is_usable_rule()).withColumn(
            "source_norm", source_key
        )

    @cached_property
    def sources(self) -> Lookup:
        """Lookup of ``channel_name`` and ``utm_medium`` by ``source_norm``."""
        return self._first_rule_per("source_norm", self.usable)

    @cached_property
    def spellings(self) -> Lookup:
        """Lookup of rules by ``source_raw``, without normalisation."""
        return self._first_rule_per("source_raw", self.usable)

    @cached_property
    def channels(self) -> Lookup:
        """Lookup of ``channel_group``, ``is_paid`` and ``first_source`` by ``channel_name``."""
        mapped_channels = self.usable.selectExpr(
            "channel_name",
            "channel_group",
            "is_paid",
            "source_raw AS first_source",
            "struct(false AS is_fallback, record_no) AS priority",
        )
        fallback = mapped_channels.sparkSession.range(1, numPartitions=1).select(
            lit(FALLBACK_CHANNEL).alias("channel_name"),
            lit(FALLBACK_CHANNEL).alias("channel_group"),
            lit(0).alias("is_paid"),
            expr("struct(true AS is_fallback, id AS record_no) AS priority"),
        )
        candidates = mapped_channels.unionByName(fallback, allowMissingColumns=True)
        return self._first_rule_per("channel_name", candidates, order="priority")

    def with_channel(
        self, df: DataFrame, source: Column | str = "utm_source"
    ) -> DataFrame:
        """Add the ``channel_name`` of each row's source."""
        return self._match(df, source, "channel_name").fillna(
            {"channel_name": FALLBACK_CHANNEL}
        )

    def with_rule_no(self, df: DataFrame) -> DataFrame:
        """Add ``rule_no``, a compact reference to the channel that reduces shuffle size."""
        return self._match(df, "utm_source", "record_no AS rule_no")

    def with_channel_of_rule(self, df: DataFrame) -> DataFrame:
        """Add ``channel_name`` by looking up each row's ``rule_no``."""
        numbered_rules = self.usable.withColumn("rule_no", col("record_no"))
        enriched = self._first_rule_per("rule_no", numbered_rules).attach(
            df, "channel_name"
        )
        return enriched.fillna({"channel_name": FALLBACK_CHANNEL})

    def source_report(self, crm_leads: DataFrame, touchpoints: DataFrame) -> DataFrame:
        """Return each observed source's channel, row counts and count of unnormalised rows."""
        combined = crm_leads.selectExpr("utm_source", "true AS in_crm").union(
            touchpoints.selectExpr("utm_source", "false AS in_crm")
        )
        counts = combined.groupBy(normalize("utm_source").alias("source_norm")).agg(
            expr("count_if(in_crm) AS crm_rows"),
            expr("count_if(NOT in_crm) AS touch_rows"),
            count_if(col("utm_source") != normalize("utm_source")).alias("noisy_rows"),
        )
        fallback = {"channel_name": FALLBACK_CHANNEL, "utm_medium": FALLBACK_MEDIUM}
        matched = self.sources.attach(counts, *fallback, "true AS matched")
        mapped = matched.fillna({**fallback, "matched": False})
        return self.channels.attach(mapped, "channel_group", "is_paid").select(
            "source_norm",
            "channel_name",
            "channel_group",
            "is_paid",
            "utm_medium",
            "matched",
            "crm_rows",
            "touch_rows",
            "noisy_rows",
        )

    def _match(self, df: DataFrame, source: Column | str, column: str) -> DataFrame:
        normalised = df.withColumn("source_norm", normalize(source))
        return self.sources.attach(normalised, column).drop("source_norm")

    def _first_rule_per(
        self, key: str, rules: DataFrame, order: str = "record_no"
    ) -> Lookup:
        # Rules that are small enough to broadcast can be grouped in one task, without a shuffle.
        if self._bytes <= BROADCAST_LIMIT_BYTES:
            rules = rules.coalesce(1)
        return Lookup(keep_first(rules, [key], order=order), (key,), self._bytes)
