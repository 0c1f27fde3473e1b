"""Remove boilerplate lines that appear on many different sites.

Boilerplate is identified by distinct site count rather than total frequency, so lines repeated
within one large site do not qualify. Lines are shuffled as 64-bit hashes, and each task emits one
small sketch per line, regardless of how many of its documents contain that line.
"""

import math
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwatch.llm.columns import (
    make_arrow_udf,
    row_key,
    broadcast_model,
    unique_column_name,
    sanitize_text,
)
from cellwatch.llm.words import KeyIndex
from cellwatch.runtime.scratch import materialize
from cellwatch.runtime.session import apply_defaults

MIN_SITES = 10
# A sketch has 2 ** SKETCH_BITS registers.
SKETCH_BITS = 10
# Maximum number of boilerplate line hashes to broadcast (32 MB).
MAX_BROADCAST_LINES = 4_000_000
# An estimate within this many standard errors of the threshold is replaced by an exact count.
_ERROR_MARGIN_SIGMAS = 6
_WHITE_SPACE = " \t\r\x0b\x0c"


def _split_lines() -> Column:
    return F.split(sanitize_text(), "\n")


def _hash_lines() -> Column:
    def hash_line(line: Column) -> Column:
        # Trimming scans the whole line, so only trim lines with leading or trailing whitespace.
        needs_trim = reduce(
            or_, [line.startswith(c) | line.endswith(c) for c in _WHITE_SPACE]
        )
        return F.xxhash64(
            F.when(needs_trim, F.btrim(line, F.lit(_WHITE_SPACE))).otherwise(line)
        )

    return F.transform(_split_lines(), hash_line)


def extract_line_occurrences(documents: DataFrame, site: str = "source") -> DataFrame:
    """Return a ``document`` key, ``position``, and ``line`` and ``site`` hashes per non-blank line.

    Leading and trailing whitespace is ignored when hashing lines. All null sites count as one site.
    """
    lines_df = documents.select(
        row_key().alias("document"),
        F.xxhash64(site).alias("site"),
        _hash_lines().alias("lines"),
    ).select("document", "site", F.posexplode_outer("lines").alias("position", "line"))
    return lines_df.filter(F.col("line") != F.xxhash64(F.lit("")))


def build_site_sketches(
    occurrences: DataFrame, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Aggregate the sites of each ``line`` into a HyperLogLog ``sketch``, merged across tasks."""
    return occurrences.groupBy("line").agg(
        F.hll_sketch_agg("site", sketch_bits).alias("sketch")
    )


def find_boilerplate_lines(
    occurrences: DataFrame, min_sites: int = MIN_SITES, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Return each ``line`` on at least ``min_sites`` sites, its ``sites`` count and ``exact`` flag.

    Sketch estimates classify lines that are clearly above or below the threshold. Only the rest
    get an exact distinct count, which is cheap because lines near the threshold have few sites.
    """
    error_factor = math.exp(_ERROR_MARGIN_SIGMAS * 1.04 / math.sqrt(2**sketch_bits))
    lower_bound = math.floor(min_sites / error_factor)
    upper_bound = math.ceil(min_sites * error_factor)
    site_count = F.col("sites")
    estimates_df = materialize(
        build_site_sketches(occurrences, sketch_bits)
        .select("line", F.hll_sketch_estimate("sketch").alias("sites"))
        .filter(site_count >= lower_bound)
    )
    exact_counts_df = (
        occurrences.join(
            estimates_df.filter(site_count <= upper_bound), "line", "left_semi"
        )
        .groupBy("line")
        .agg(F.count_distinct("site").alias("sites"))
        .filter(site_count >= min_sites)
    )
    approx_counts_df = estimates_df.filter(site_count > upper_bound).withColumn(
        "exact", F.lit(False)
    )
    return approx_counts_df.unionByName(
        exact_counts_df.withColumn("exact", F.lit(True))
    )


def remove_boilerplate(
    documents: DataFrame,
    site: str = "source",
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
    count_as: str | None = None,
    spare_whole_copies: bool = False,
    broadcast_lines: int = MAX_BROADCAST_LINES,
) -> DataFrame:
    """Remove lines that appear on at least ``min_sites`` sites, keeping every row of ``documents``.

    Blank lines and line order are preserved. Texts without boilerplate, including nulls, are
    unchanged; all-boilerplate texts become empty. Duplicate rows do not increase site counts and
    are cleaned identically. ``count_as`` names a column to add or overwrite with the number of
    lines removed.

    An article copied in full to ``min_sites`` sites consists entirely of boilerplate lines. With
    ``spare_whole_copies``, texts that would become blank are left unchanged, so that downstream
    document deduplication can keep one copy.

    With at most ``broadcast_lines`` distinct lines to remove, a broadcast lookup avoids shuffling
    the texts. Otherwise, a join shuffles each text once and produces the same result.
    """
    apply_defaults(documents.sparkSession)
    occurrences_df = materialize(extract_line_occurrences(documents, site))
    # Materialize both sides of each join so Spark knows their sizes and can split skewed keys.
    boilerplate_df = materialize(
        find_boilerplate_lines(occurrences_df, min_sites, sketch_bits).select("line")
    )
    positions_col = unique_column_name(documents, "positions")
    cleaned_col = unique_column_name(documents, "rest")
    if boilerplate_df.count() <= broadcast_lines:
        annotated_df = documents.withColumn(
            positions_col, _positions_by_lookup(boilerplate_df)
        )
    else:
        matched_lines_df = occurrences_df.join(boilerplate_df, "line", "left_semi")
        annotated_df = _with_positions_by_join(
            documents, matched_lines_df, positions_col
        )

    annotated_df = annotated_df.withColumn(
        cleaned_col,
        F.when(F.size(positions_col) > 0, _remove_lines(F.col(positions_col))),
    )
    should_replace = (
        F.col(cleaned_col).rlike(r"\S")
        if spare_whole_copies
        else F.isnotnull(cleaned_col)
    )
    column_updates = {
        "text": F.when(should_replace, F.col(cleaned_col)).otherwise(F.col("text"))
    }
    if count_as:
        column_updates[count_as] = (
            F.when(should_replace, F.size(positions_col)).otherwise(0).cast("long")
        )
    return annotated_df.withColumns(column_updates).drop(positions_col, cleaned_col)


def _positions_by_lookup(boilerplate: DataFrame) -> Column:
    """Return a column of boilerplate line positions. The input must be small enough to broadcast."""
    spark = boilerplate.sparkSession
    boilerplate_hashes = boilerplate.toArrow()["line"].to_numpy().view(np.uint64)
    broadcast_index = broadcast_model(spark, KeyIndex(np.sort(boilerplate_hashes)))

    def find_positions(line_hashes: pa.ListArray) -> pa.ListArray:
        match_indices, _ = broadcast_index.value.find(
            line_hashes.flatten().to_numpy().view(np.uint64)
        )
        document_offsets = np.cumsum(np.append(0, line_hashes.value_lengths()))
        match_offsets = np.searchsorted(match_indices, document_offsets)
        positions = match_indices - document_offsets[:-1].repeat(np.diff(match_offsets))
        return pa.ListArray.from_arrays(
            match_offsets.astype(np.int32), positions.astype(np.int32)
        )

    return make_arrow_udf(spark, find_positions, "array<int>")(_hash_lines())


def _with_positions_by_join(
    documents: DataFrame, occurrences: DataFrame, output_col: str
) -> DataFrame:
    """Add a column with the positions of each document's ``occurrences``, or null if it has none."""
    join_key = unique_column_name(documents, "document")
    positions_df = (
        occurrences.groupBy("document")
        .agg(F.collect_set("position"))
        .toDF(join_key, output_col)
    )
    keyed_df = documents.withColumn(join_key, row_key())
    return keyed_df.join(materialize(positions_df), join_key, "left").drop(join_key)


def _remove_lines(positions: Column) -> Column:
    """Return the text without the lines at ``positions``, in time linear in the line count."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), positions
        )
        return F.array_join(
            F.transform(remaining_positions, lambda position: lines[position]), "\n"
        )

    # Bind the lines to a lambda argument so the text is split once rather than once per line.
    return F.transform(F.array(_split_lines()), join_remaining_lines)[0]
