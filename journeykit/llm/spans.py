"""Column expressions for arrays of spans within a text. A span's ``end`` is exclusive.

All expressions run in the JVM and are subquadratic in both text length and span count.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    element_at,
    flatten,
    get,
    greatest,
    length,
    lit,
    sequence,
    size,
    sort_array,
    sqrt,
    substring,
    transform,
    zip_with,
)

Combine = Callable[[Column, Column], Column]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark would otherwise re-evaluate it for each use inside a lambda.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Combine) -> Column:
    """Compute the running sums or maxima of an array of non-negative integers.

    Each append copies the array, so the n values are scanned in chunks of sqrt(n).
    """

    def scan(items: Column, initial: Column) -> Column:
        return aggregate(
            items,
            array(initial),
            lambda acc, item: array_append(acc, combine(element_at(acc, -1), item)),
        )

    def split_into_chunks(items: Column) -> Column:
        chunk_size = sqrt(size(items)).cast("int") + 1
        starts = sequence(lit(1), size(items) + 1, chunk_size)
        return transform(starts, lambda start: F.slice(items, start, chunk_size))

    def scan_chunks(chunks: Column) -> Column:
        totals = transform(chunks, lambda chunk: aggregate(chunk, lit(0), combine))
        carries = F.slice(scan(totals, lit(0)), 1, size(chunks))
        scanned = zip_with(
            chunks,
            carries,
            lambda chunk, carry: F.slice(scan(chunk, carry), 2, size(chunk)),
        )
        return flatten(scanned)

    return let(let(values, split_into_chunks), scan_chunks)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order.

    A span is a struct whose first field is ``start``. Any extra fields are taken from the first
    span in each merged run.
    """

    def merge_runs(ordered: Column, max_ends: Column) -> Column:
        indices = transform(ordered, lambda _, i: i)
        run_starts = F.filter(
            indices, lambda i: (i == 0) | (ordered[i]["start"] > get(max_ends, i - 1))
        )

        def build_spans(start_indices: Column) -> Column:
            def build_span(start_index: Column, run_index: Column) -> Column:
                next_index = coalesce(get(start_indices, run_index + 1), size(ordered))
                return ordered[start_index].withField("end", max_ends[next_index - 1])

            return transform(start_indices, build_span)

        return let(run_starts, build_spans)

    def merge_sorted(ordered: Column) -> Column:
        running_max = prefix_scan(ordered["end"], lambda a, b: greatest(a, b))
        return let(running_max, lambda max_ends: merge_runs(ordered, max_ends))

    return let(sort_array(spans), merge_sorted)


def gaps_between(data: Column, merged_spans: Column, unit: int = 1) -> Column:
    """Return the n + 1 slices of binary ``data`` that lie outside n sorted spans.

    Span offsets are measured in units of ``unit`` bytes.
    """
    starts = array_prepend(merged_spans["end"], 0)
    ends = array_append(merged_spans["start"], (length(data) / unit).cast("int"))
    return let(
        data,
        lambda buffer: zip_with(
            starts, ends, lambda a, b: substring(buffer, a * unit + 1, (b - a) * unit)
        ),
    )


def concat_bytes(parts: Column) -> Column:
    """Concatenate an array of binary values. Casting to string and back preserves every byte."""
    return array_join(parts.cast("array<string>"), "").cast("binary")
