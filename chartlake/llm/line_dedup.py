"""Deduplication of repeated runs of lines, using a suffix array over line ids.

No repeated run can cross a unique line, so the corpus is split into *candidate spans* of repeated
lines. Identical spans are deduplicated into a single sequence, and the suffixes of these sequences
are sorted by ``prefix_doubling``. A suffix array interval with a long enough common prefix lists
all occurrences of one repeated run, of which only the first is kept.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    dense_rank,
    explode,
    flatten,
    least,
    length,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from chartlake.llm.frames import (
    WORD,
    fingerprint,
    join_lookup,
    store,
    materialize_with_row_ids,
    unique_column_name,
    with_prefix_sums,
)
from chartlake.llm.prefix_doubling import build_suffix_array
from chartlake.operators.skew import salted_join, with_group_aggregates

_DOCUMENT_KEY = ("doc_id", "version")


def find_repeated_line_runs(
    docs: DataFrame, min_lines: int = 1, min_chars: int = 200
) -> DataFrame:
    """Find the maximal spans of lines that consist only of duplicates of earlier runs.

    A run of consecutive lines is eligible if it has at least ``min_lines`` lines or ``min_chars``
    characters; by default any single line is. It is a duplicate if the same run also starts in a
    document with a smaller id, or earlier in the same one. Lines are split on LF and compared
    exactly; blank lines neither count towards nor interrupt a run. Duplicates are detected in the
    original input, not in the text left after removals.

    Returns ``doc_id``, ``version`` (a hash of the text), and zero-based ``first_line`` and
    ``last_line``. A null or empty text has no lines. Duplicate rows are treated as one document;
    different texts with the same id are ordered by version, and null ids sort last.
    """
    if min_lines < 1:
        raise ValueError("a run has at least one line")
    candidates = store(_find_candidate_spans(docs, min_lines, min_chars))
    sequences = materialize_with_row_ids(
        candidates.groupBy("content", "symbols", "chars").agg(
            F.min("place").alias("earliest")
        ),
        "sequence",
    )
    runs = _flag_duplicate_runs(sequences, min_lines, min_chars)
    grouped_runs = runs.groupBy("sequence").agg(collect_list("run").alias("runs"))
    grouped_runs = grouped_runs.join(sequences, "sequence").select(
        "content", "earliest", "runs"
    )

    run, line_numbers = col("run"), col("numbers")
    spans = (
        salted_join(candidates, grouped_runs, ["content"], "place")
        .withColumn("run", explode("runs"))
        .where(run["is_copy"] | (col("place") != col("earliest")))
        .select(
            "place.doc_id",
            "place.version",
            line_numbers[run["offset"]].alias("first_line"),
            line_numbers[run["offset"] + run["lines"] - 1].alias("last_line"),
        )
    )
    return _merge_spans(spans)


def delete_repeated_lines(
    docs: DataFrame, min_lines: int = 1, min_chars: int = 200
) -> DataFrame:
    """Remove the spans found by ``find_repeated_line_runs`` and record them in ``deleted_runs``.

    No rows are dropped. A text with all its lines removed becomes empty, and a null text stays null.
    An existing ``deleted_runs`` column is overwritten; other columns are preserved.
    """
    spans = sort_array(collect_list(struct("first_line", "last_line"))).alias("spans")
    duplicates = store(
        find_repeated_line_runs(docs, min_lines, min_chars)
        .groupBy(*_DOCUMENT_KEY)
        .agg(spans)
    )
    # This table grows with the corpus, so don't broadcast it; a hash join avoids sorting the text.
    duplicates = duplicates.hint("shuffle_hash")
    joined, lookup_col = join_lookup(
        docs, duplicates, doc_id=col("doc_id"), version=xxhash64("text")
    )
    spans = col(lookup_col)["spans"]
    lines_col = unique_column_name(joined)

    deleted_indices = flatten(
        transform(spans, lambda s: sequence(s["first_line"], s["last_line"]))
    )
    retained_indices = array_except(
        sequence(lit(0), size(lines_col) - 1), deleted_indices
    )
    deduped_text = array_join(
        transform(retained_indices, lambda i: col(lines_col)[i]), "\n"
    )
    columns = {
        "text": when(spans.isNotNull(), deduped_text).otherwise(col("text")),
        "deleted_runs": coalesce(spans, array()),
    }
    lines = when(spans.isNotNull(), split("text", "\n"))
    return (
        joined.withColumn(lines_col, lines)
        .withColumns(columns)
        .drop(lookup_col, lines_col)
    )


def _find_candidate_spans(docs: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Find the maximal spans of repeated lines that are large enough to contain an eligible run.

    Each has a corpus position (``place``), line ids (``symbols``), line ``numbers`` and lengths.
    """
    exploded = docs.select(
        "doc_id", xxhash64("text").alias("version"), split("text", "\n").alias("lines")
    ).select(
        *_DOCUMENT_KEY,
        posexplode(_non_blank_lines(col("lines"))).alias("index", "line")
    )
    lines = store(exploded.select(*_DOCUMENT_KEY, "index", "line.*"))
    repeated = materialize_with_row_ids(
        lines.groupBy("hash").count().where(col("count") > 1), "symbol"
    )

    doc_window = Window.partitionBy(*_DOCUMENT_KEY).orderBy("index")
    line_struct = struct("index", "number", "symbol", "chars")
    span_lines = col("members")
    start = span_lines[0]["index"].alias("index")
    position = struct(col("doc_id").isNull().alias("last"), *_DOCUMENT_KEY, start)
    return (
        salted_join(lines, repeated.drop("count"), ["hash"], "doc_id")
        .withColumn("stretch", col("index") - dense_rank().over(doc_window))
        .groupBy(*_DOCUMENT_KEY, "stretch")
        .agg(sort_array(collect_set(line_struct)).alias("members"))
        .where(
            (size(span_lines) >= min_lines)
            | (_sum_chars(span_lines["chars"]) >= min_chars)
        )
        .select(
            position.alias("place"),
            fingerprint(span_lines["symbol"]).alias("content"),
            span_lines["symbol"].alias("symbols"),
            span_lines["number"].alias("numbers"),
            span_lines["chars"].alias("chars"),
        )
    )


def _non_blank_lines(lines: Column) -> Column:
    """Return a (``number``, ``hash``, ``chars``) struct for each non-blank line."""

    def to_line_struct(line: Column, line_number: Column) -> Column:
        fields = fingerprint(line).alias("hash"), length(line).alias("chars")
        return when(line.rlike(WORD), struct(line_number.alias("number"), *fields))

    return array_compact(transform(lines, to_line_struct))


def _sum_chars(char_counts: Column) -> Column:
    return aggregate(char_counts, lit(0), lambda acc, x: acc + x)


def _flag_duplicate_runs(
    sequences: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """Return each short eligible ``run``, flagged if it has an earlier occurrence.

    Any longer repeated run is a union of runs of up to ``min_lines`` lines. Two-line runs are always
    considered, since they cover the blank lines within a run.
    """

    def get_eligible_lengths(_: Column, offset: Column) -> Column:
        max_length = least(size("chars") - offset, lit(max(min_lines, 2)))
        return F.filter(
            sequence(lit(1), max_length),
            lambda n: (n >= min_lines)
            | (_sum_chars(F.slice("chars", offset + 1, n)) >= min_chars),
        )

    lengths = posexplode(transform("chars", get_eligible_lengths)).alias(
        "offset", "lengths"
    )
    runs = (
        build_suffix_array(sequences)
        .join(sequences.select("sequence", "earliest", lengths), ["sequence", "offset"])
        .withColumn("lines", explode("lengths"))
    )
    # Among runs of equal length, a run starts a new interval unless the previous suffix shares it.
    starts_interval = (col("lcp") < col("lines")).cast("long")
    numbered = with_prefix_sums(
        runs.drop("lengths"), ["lines"], ["rank"], opened=starts_interval
    )
    intervals = store(numbered.withColumn("interval", col("opened") + starts_interval))
    position = struct("earliest", "offset")
    with_first = with_group_aggregates(
        intervals, ["lines", "interval"], "rank", first=F.min(position)
    )
    run = struct("offset", "lines", (position != col("first")).alias("is_copy"))
    return with_first.select("sequence", run.alias("run"))


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    doc_window = Window.partitionBy(*_DOCUMENT_KEY).orderBy("first_line")
    prev_max_end = F.max("last_line").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("gap", col("first_line") > prev_max_end + 1)
        .withColumn("span", count_if("gap").over(doc_window))
        .groupBy(*_DOCUMENT_KEY, "span")
        .agg(
            F.min("first_line").alias("first_line"),
            F.max("last_line").alias("last_line"),
        )
        .drop("span")
    )
