"""Command-line interface for the corpus jobs."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from journeykit.llm import queries

Job = Callable[[SparkSession, str], DataFrame]

JOBS = {
    job.__name__: job
    for job in (
        queries.simhash_groups,
        queries.document_token_counts,
        queries.quality_rule_verdicts,
        queries.quality_scores,
        queries.toxicity_scores,
        queries.repeated_substring_removal,
        queries.packed_pieces,
        queries.mixture_draws,
        queries.personal_data_spans,
        queries.embedding_neighbours,
    )
}


def main(
    jobs: Mapping[str, Job] = JOBS, arguments: Sequence[str] | None = None
) -> None:
    """Run one of ``jobs`` on a directory of tables and write the result as Parquet.

    The job name argument is omitted when there is only one job.
    """
    parser = argparse.ArgumentParser(
        epilog="\n".join(
            f"{name}: {inspect.getdoc(job)}" for name, job in jobs.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.set_defaults(job=next(iter(jobs)))
    if len(jobs) > 1:
        parser.add_argument("job", choices=jobs, metavar="job")
    parser.add_argument(
        "--input", required=True, help="folder of documents, labels and embeddings"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the result, as Parquet"
    )
    options = parser.parse_args(arguments)
    builder = SparkSession.builder.appName(options.job).config(
        "spark.ui.enabled", False
    )
    jobs[options.job](builder.getOrCreate(), options.input).write.parquet(
        options.output
    )
