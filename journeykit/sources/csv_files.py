"""Ingestion and export of CSV files with headers, preserving text values exactly."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, IntegralType, StructType

from journeykit.functions.dates import date_key, parse_date
from journeykit.functions.text import WHITE_SPACE, null_if_missing
from journeykit.sources.schemas import (
    EXTRACT_SCHEMAS,
    TEXT,
    require_columns,
    schema,
    drop_fields,
)

# RFC 4180. Spark's defaults would escape with backslashes, drop NUL characters and trim values.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(
    spark: SparkSession,
    path: str,
    target_schema: StructType,
    optional: Collection[str] = (),
    aliases: Mapping[str, str] | None = None,
    one_record_per_line: bool = False,
) -> DataFrame:
    """Read a CSV file, or a directory of files with identical headers, into ``target_schema``.

    Header names are trimmed, lowercased and mapped through ``aliases``. Columns may be in any
    order, and unknown ones are ignored. Missing ``optional`` columns are omitted; any other missing
    column raises an error. Missing-value tokens and values that cannot be cast become null.

    Multiline CSV is not splittable, so each file is parsed by a single task. If no quoted value
    contains a line break, set ``one_record_per_line`` to split large files across tasks.
    """
    renames = {header.lower(): name for header, name in (aliases or {}).items()}
    options = CSV_OPTIONS | {"multiLine": not one_record_per_line}
    header = spark.read.options(**options).csv(path).columns
    normalized_header = [name.strip(WHITE_SPACE).lower() for name in header]
    columns = [renames.get(name, name) for name in normalized_header]
    require_columns(
        path, columns, [name for name in target_schema.names if name not in optional]
    )

    # With enforceSchema=False, Spark validates every file's header against this schema, so a file
    # with reordered columns fails instead of being silently misaligned.
    string_schema = schema(**dict.fromkeys(header, TEXT))
    raw_df = (
        spark.read.options(**options, enforceSchema=False)
        .schema(string_schema)
        .csv(path)
    )
    raw_df = raw_df.toDF(*[f"field_{index}" for index in range(len(header))])
    fields = [field for field in target_schema if field.name in columns]
    cleaned_df = raw_df.withColumns(
        {
            field.name: null_if_missing(f"field_{columns.index(field.name)}")
            for field in fields
        }
    )
    return cleaned_df.selectExpr(
        *[_cast_sql(field.name, field.dataType) for field in fields]
    )


def _cast_sql(name: str, target_type: DataType) -> str:
    # DataFrame libraries write integers as "3.0" when the column contains a missing value.
    value = (
        f"regexp_replace({name}, '[.]0*$', '')"
        if isinstance(target_type, IntegralType)
        else name
    )
    return f"try_cast({value} AS {target_type.simpleString()}) AS {name}"


def read_crm_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CRM export, parsing its dates and adding date keys.

    Invalid dates become null; no rows are dropped.
    """
    parsed_df = read_csv(
        spark, path, drop_fields(EXTRACT_SCHEMAS["crm_leads"], "received_at")
    ).withColumns(
        {name: parse_date(name) for name in ("lead_created_date", "enrollment_date")}
    )
    return parsed_df.select(
        "record_no",
        "prospect_id",
        "lead_number",
        "lead_created_date",
        date_key("lead_created_date").alias("created_date_key"),
        "utm_source",
        "utm_medium",
        "utm_campaign",
        "max_stage_reached",
        "enrollment_date",
        date_key("enrollment_date").alias("enrollment_date_key"),
        "commission_inr",
    )
