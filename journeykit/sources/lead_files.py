"""Ingestion of uploaded lead CSV files, each with its own header.

Files are processed as a table of lines (``file_name``, ``line_no``, ``line_text``), so a large file
is parsed in parallel and small files do not each need a separate job.
"""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    expr,
    lit,
    size,
    transform,
)

from journeykit.functions.csv_records import parse_csv_fields
from journeykit.functions.numbers import parse_number
from journeykit.functions.text import null_if_missing, strip
from journeykit.operators.lookup import Lookup
from journeykit.operators.ordering import add_file_row_numbers
from journeykit.runtime import run_concurrently, snapshot
from journeykit.sources.schemas import (
    EXTRACT_SCHEMAS,
    LEAD_FILE_HEADERS,
    TEXT,
    drop_fields,
)
from journeykit.sources.tables import Table

# A file is rejected unless its header contains all of these columns.
REQUIRED_HEADERS = (
    "Prospect ID",
    "Lead Number",
    "Lead Source",
    "Converted",
    "Specialization",
    "Total Time Spent on Website",
)

UPLOADED_LEAD = drop_fields(EXTRACT_SCHEMAS["lead_profiles"], "record_no")


class LeadFiles:
    """Parses uploaded files into a header report, typed leads and malformed lines."""

    def __init__(self, lines: DataFrame):
        self._lines = lines

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "LeadFiles":
        """Load the text files in ``folder``, using each file's full path as ``file_name``."""
        lines = add_file_row_numbers(spark.read.text(folder), "line_no", per_file=True)
        return cls(lines.withColumnRenamed("value", "line_text"))

    def header_report(self) -> DataFrame:
        """Return one row per file with its acceptance status and any missing columns."""
        return _read_headers(self._lines).select(
            "file_name", "column_count", "missing_columns", "accepted", "data_lines"
        )

    def leads(self) -> DataFrame:
        """Return well-formed lines of accepted files as typed rows. Invalid numbers become null."""
        raw_leads = self._data_lines.filter("size(fields) = column_count").selectExpr(
            "file_name",
            "line_no",
            *[
                f"get(fields, places[{index}]) AS {name}"
                for index, name in enumerate(LEAD_FILE_HEADERS.values())
            ],
        )
        return raw_leads.withColumns(
            {
                field.name: (
                    null_if_missing(field.name)
                    if field.dataType == TEXT
                    else parse_number(field.name, field.dataType)
                )
                for field in UPLOADED_LEAD
            }
        )

    def malformed_lines(self) -> DataFrame:
        """Return the lines of accepted files that are invalid CSV or have the wrong field count."""
        return self._data_lines.filter(
            "fields IS NULL OR size(fields) <> column_count"
        ).selectExpr(
            "file_name",
            "line_no",
            "line_text",
            "if(fields IS NULL, 'bad_quoting', 'field_count') AS reason",
        )

    def ingest(self, folder: str) -> DataFrame:
        """Write the leads, rejected files and malformed lines, and return the stored leads."""
        rejected_files = self.header_report().filter("NOT accepted")
        leads = self.leads()
        malformed_lines = self.malformed_lines()
        stored_leads, *_ = run_concurrently(
            self._lines.sparkSession,
            lambda: Table.store(leads, f"{folder}/uploaded_leads"),
            lambda: Table.store(rejected_files, f"{folder}/refused_files"),
            lambda: Table.store(malformed_lines, f"{folder}/malformed_lines"),
        )
        return stored_leads

    @cached_property
    def _data_lines(self) -> DataFrame:
        """Data lines, parsed once for both outputs. Only malformed lines keep their raw text."""
        malformed_text = expr("if(size(fields) = column_count, NULL, line_text)")
        return snapshot(self.split_lines().withColumn("line_text", malformed_text))

    def split_lines(self) -> DataFrame:
        """Return the data lines of accepted files with their ``fields`` and header layout."""
        positions = ", ".join(
            f"int(array_position(names, '{header}') - 1)"
            for header in LEAD_FILE_HEADERS
        )
        accepted = _read_headers(self._lines.filter("line_no = 1")).filter("accepted")
        layouts = accepted.selectExpr(
            "file_name", "column_count", f"array({positions}) AS places"
        )
        lines = Lookup.of(snapshot(layouts), "file_name").attach(
            self._lines.filter("line_no > 1"), "column_count", "places", how="inner"
        )
        return lines.withColumn("fields", parse_csv_fields("line_text"))


def _read_headers(lines: DataFrame) -> DataFrame:
    column_names = transform(parse_csv_fields("header"), strip)
    missing = array_join(array_except(lit(list(REQUIRED_HEADERS)), "names"), ",")
    return (
        lines.groupBy("file_name")
        .agg(
            expr(
                "max(line_text) FILTER (WHERE line_no = 1 AND line_text <> '') AS header"
            ),
            expr("count_if(line_no > 1) AS data_lines"),
        )
        .withColumn("names", coalesce(column_names, array()))
        .withColumns({"column_count": size("names"), "missing_columns": missing})
        .withColumn("accepted", expr("missing_columns = ''"))
    )
