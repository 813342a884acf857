"""Read a folder of CSV files as raw records, the loader's input format.

Spark's CSV reader uses one header for all files, discards each record's raw text, and reads a
file in a single task when fields may contain line breaks. This module reads files as lines, in
splits of any size. Whether a split starts inside a quoted field is derived from a small summary of
the preceding splits, so even a single large file is read in parallel. Only multiline records
have their text shuffled and staged. All others go straight from the scan to the parser.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.functions.arithmetic import or_zero
from tillhouse.functions.csv_text import (
    as_continuation_line,
    ends_inside_quotes,
    is_well_formed,
)
from tillhouse.functions.dates import to_utc_timestamp_ntz
from tillhouse.model import HOLIDAYS, PERIOD_TARGETS, SPECS
from tillhouse.operators.ordering import add_row_numbers
from tillhouse.operators.relational import join_groups, union_all
from tillhouse.operators.sieve import split_by_bloom_filter
from tillhouse.operators.staging import stage
from tillhouse.session import apply_session_defaults
from tillhouse.sources.literal import create_literal_df

_CSV_EXTENSION_PATTERN = r"\.csv(\.gz|\.bz2)?\z"
_BYTE_ORDER_MARK = "\ufeff"

# Longest first, so that pedido_item_1.csv never matches pedido, even when only that table is requested.
_TABLE_NAMES = sorted(
    (spec.delivered_as for spec in (*SPECS.values(), HOLIDAYS, PERIOD_TARGETS)), key=len
)[::-1]

# Upper bound on the number of lines in one split.
_LINES_PER_SPLIT = 2**32

# An unterminated quote can span a whole split, so the ids of the following lines are generated in chunks of this size.
_LINES_PER_LIST = 4096

_FILE_KEY_COLUMNS = ["arquivo", "recebido_em"]
_SPLIT_KEY_COLUMNS = ["arquivo", "split"]
_LINEAGE_COLUMNS = ("id", "arquivo", "tabela", "cabecalho", "linha", "recebido_em")
_RECORD_SCHEMA = (
    "id bigint, arquivo string, tabela string, cabecalho string, linha bigint, registro string, "
    "recebido_em timestamp_ntz"
)


def read_deliveries(
    spark: SparkSession,
    folder: str,
    tables: Sequence[str],
    staging: str | None = None,
    skipping: DataFrame | None = None,
) -> DataFrame:
    """Read the raw records for ``tables`` from the UTF-8 CSV files under ``folder``, recursively.

    File names must end in ``.csv``, ``.csv.gz`` or ``.csv.bz2``. The table is inferred from the
    first word of the file name (``pedido.csv``, ``Pedido_jan.CSV``), falling back to the parent
    folder's name. The first line is the header. Record ids increase by file path and position,
    ``linha`` is the line on which a record starts, and ``recebido_em`` is the file's modification
    time in UTC. Empty lines and the files listed in ``skipping`` are skipped.

    Split metadata is computed eagerly. Evaluating the result rescans the files and fails if line
    positions have changed. Multiline records are staged in ``staging``, by default the scratch folder.
    """
    record_dfs = [create_literal_df(spark, [], _RECORD_SCHEMA)]
    new_files = _list_files(spark, folder).where(F.col("tabela").isin(list(tables)))
    if skipping is not None:
        new_files = new_files.join(skipping, _FILE_KEY_COLUMNS, "left_anti")
    new_files = stage(new_files)
    min_mtime_by_table = dict(
        new_files.groupBy("tabela").agg(F.min("modified")).collect()
    )
    if not min_mtime_by_table:
        return record_dfs[0]

    # The default depends on the number of executors, so the second scan could get different split boundaries.
    apply_session_defaults(
        spark,
        {"spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)},
    )
    text_df = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
    lines_by_table = {
        table: _read_lines(text_df, table, min_mtime)
        for table, min_mtime in min_mtime_by_table.items()
    }
    splits = _compute_split_metadata(
        _with_quote_transitions(union_all(lines_by_table.values()))
    )
    splits = stage(
        splits.join(
            new_files.select("arquivo", "tabela", F.lit(True).alias("is_new")),
            "arquivo",
            "left",
        )
    )
    # Scan each table separately, so that reading one table doesn't open the files of the others.
    numbered_dfs = {
        table: _with_line_positions(df, splits).withColumn("tabela", F.lit(table))
        for table, df in lines_by_table.items()
    }
    multiline_splits = splits.where(F.col("is_new") & F.col("has_open_cells"))
    multiline_tables = sorted(
        row.tabela for row in multiline_splits.select("tabela").distinct().collect()
    )

    text = F.col("registro")
    record_dfs += [
        df.select(*_LINEAGE_COLUMNS, text)
        for table, df in numbered_dfs.items()
        if table not in multiline_tables
    ]
    if multiline_tables:
        record_dfs.append(
            _assemble_records(
                union_all(numbered_dfs[table] for table in multiline_tables), staging
            )
        )
    # Only a record's trailing carriage return is part of the line ending.
    records = union_all(record_dfs).withColumn("registro", _strip_trailing_cr(text))
    return records.where((F.col("linha") > 1) & (text != ""))


def find_unrecognized_files(
    spark: SparkSession, folder: str, tables: Sequence[str]
) -> DataFrame:
    """Return the files under ``folder`` that are not CSV files for any of ``tables``.

    Empty files are omitted, as they have no data to lose. Spark ignores names starting with a dot or an underscore.
    """
    return (
        _list_files(spark, folder)
        .where(~F.col("tabela").isin(list(tables)).eqNullSafe(True))
        .select(*_FILE_KEY_COLUMNS)
    )


def _list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one metadata row per file. File content is not selected, so it is never read."""
    files = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    return files.select(
        *_file_key_columns(),
        _infer_table_name().alias("tabela"),
        _file_modification_time().alias("modified"),
    )


def _file_key_columns() -> list[Column]:
    received_at = to_utc_timestamp_ntz("_metadata.file_modification_time")
    return [
        F.col("_metadata.file_path").alias("arquivo"),
        received_at.alias("recebido_em"),
    ]


def _file_modification_time() -> Column:
    return F.unix_micros("_metadata.file_modification_time")


def _infer_table_name() -> Column:
    file_name = F.lower("_metadata.file_name")
    table_prefix = F.regexp_extract(
        file_name, rf"\A({'|'.join(map(re.escape, _TABLE_NAMES))})(?!\p{{L}})", 1
    )
    folder_name = F.lower(
        F.substring_index(F.substring_index("_metadata.file_path", "/", -2), "/", 1)
    )
    table = F.coalesce(
        F.nullif(table_prefix, F.lit("")),
        F.when(folder_name.isin(_TABLE_NAMES), folder_name),
    )
    return F.when(file_name.rlike(_CSV_EXTENSION_PATTERN), table)


def _read_lines(text_df: DataFrame, table: str, min_mtime: int) -> DataFrame:
    """Read the lines of a table's files. Files modified before ``min_mtime`` are pruned without being opened."""
    return text_df.where(
        (_infer_table_name() == table) & (_file_modification_time() >= min_mtime)
    ).select(
        *_file_key_columns(),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("registro"),
    )


def _with_quote_transitions(lines: DataFrame) -> DataFrame:
    """Add each line's effect on the quote state (inside or outside a quoted field).

    A line can preserve the state, toggle it (it opens a field, or closes one that was open), or
    reset it to "outside" unconditionally, as every malformed line does.
    """
    has_quote = F.col("registro").contains('"')
    opens_quote = has_quote & F.expr(ends_inside_quotes("registro"))
    stays_in_quotes = ~has_quote | F.expr(
        ends_inside_quotes(as_continuation_line("registro"))
    )
    return lines.withColumns(
        {"flips": opens_quote.cast("int"), "resets": ~opens_quote & ~stays_in_quotes}
    )


def _compute_split_metadata(lines: DataFrame) -> DataFrame:
    """Compute each split's number, file header, line offset and initial quote state."""
    position = F.col("position")
    last_reset = F.col("last_reset")
    split_stats = lines.groupBy(*_SPLIT_KEY_COLUMNS).agg(
        F.min(position).alias("first"),
        F.count("*").alias("size"),
        F.max(F.when(F.col("resets"), position)).alias("last_reset"),
        F.collect_list(F.when(F.col("flips") == 1, position)).alias("openers"),
        F.min_by(F.when(F.col("split") == 0, F.col("registro")), position).alias(
            "header"
        ),
    )
    splits = split_stats.withColumns(
        {
            "header": _strip_trailing_cr(
                F.regexp_replace("header", rf"\A{_BYTE_ORDER_MARK}", "")
            ),
            "flips": F.size(
                F.filter(
                    "openers", lambda pos: last_reset.isNull() | (pos > last_reset)
                )
            ),
            "resets": last_reset.isNotNull(),
            "last_opener": F.array_max("openers"),
        }
    )

    file_window = Window.partitionBy("arquivo").orderBy("split")
    splits = _with_prior_quote_toggles(splits, file_window).withColumn(
        "offset", or_zero(F.sum("size").over(_before(file_window)))
    )
    last_open_quote_line = F.col("offset") + F.col("last_opener") - F.col("first") + 1
    split_metadata = splits.select(
        *_SPLIT_KEY_COLUMNS,
        "first",
        "size",
        "offset",
        F.first("header").over(file_window).alias("cabecalho"),
        F.col("flips_before").alias("entry_flips"),
        F.max(last_open_quote_line).over(_before(file_window)).alias("entry_opener"),
        ((F.col("flips_before") % 2 == 1) | F.col("last_opener").isNotNull()).alias(
            "has_open_cells"
        ),
    )
    return add_row_numbers(split_metadata, _SPLIT_KEY_COLUMNS, "split_number", start=0)


def _with_line_positions(lines: DataFrame, splits: DataFrame) -> DataFrame:
    """Filter ``lines`` to new files and add the record id, line number and split metadata."""
    row_number = F.col("position") - F.col("first") + 1
    mismatch_error = F.raise_error(
        F.concat(
            "arquivo", F.lit(" changed, or was split differently, while it was read")
        )
    )
    joined_df = lines.join(splits, _SPLIT_KEY_COLUMNS, "left")
    new_lines = joined_df.where(
        F.when(row_number.between(1, F.col("size")), F.col("is_new")).otherwise(
            mismatch_error
        )
    )
    return new_lines.withColumns(
        {
            "id": F.col("split_number") * _LINES_PER_SPLIT + row_number,
            "linha": F.col("offset") + row_number,
        }
    )


def _assemble_records(lines: DataFrame, staging: str | None) -> DataFrame:
    """Assemble records from `_with_line_positions` output. Nearly all single-line records bypass the shuffle."""
    spans = stage(
        _find_multiline_spans(_with_quote_transitions(lines.where("has_open_cells")))
    )
    candidates, single_line_records = split_by_bloom_filter(
        lines.select(*_LINEAGE_COLUMNS, "registro"), spans.select("id"), spans.count()
    )
    fragments = stage(candidates.join(spans, "id", "left"), staging)
    return union_all(
        [single_line_records, stage(_merge_continuation_lines(fragments), staging)]
    )


def _find_multiline_spans(lines: DataFrame) -> DataFrame:
    """Return the ``id`` and ``start`` of `_with_quote_transitions` lines that begin or end inside a quoted field.

    Only lines that can change the quote state and the last line of each split are sorted, without their text.
    Each of these starts in the same state as the skipped lines immediately before it.
    """
    line_id = F.col("id")
    row_number = F.col("linha") - F.col("offset")
    opens_quote = F.col("flips") == 1
    is_continuation = F.col("start") < F.col("linha")
    boundary_lines = lines.where(
        opens_quote | F.col("resets") | (row_number == F.col("size"))
    ).select(
        "split_number", "id", "linha", "flips", "resets", "entry_flips", "entry_opener"
    )
    previous_id = F.coalesce(
        F.lag(line_id).over(_split_window()), F.col("split_number") * _LINES_PER_SPLIT
    )
    id_ranges = _with_record_starts(boundary_lines).withColumn(
        "first", F.when(is_continuation, previous_id + 1).otherwise(line_id)
    )
    chunk_start = F.explode(F.sequence("first", line_id, F.lit(_LINES_PER_LIST)))
    chunks = id_ranges.where(opens_quote | is_continuation).withColumn(
        "first", chunk_start
    )
    chunk_line_ids = F.sequence(
        "first", F.least(F.col("first") + _LINES_PER_LIST - 1, line_id)
    )
    return chunks.select(F.explode(chunk_line_ids).alias("id"), "start")


def _with_record_starts(lines: DataFrame) -> DataFrame:
    """Add ``start``, the line number on which each line's record begins."""
    window = _split_window()
    in_quotes = (
        F.col("flips_before")
        + F.when(F.col("was_reset"), 0).otherwise(F.col("entry_flips"))
    ) % 2 == 1
    last_open_quote_line = F.max(F.when(F.col("flips") == 1, F.col("linha"))).over(
        _before(window)
    )
    start_line = F.when(
        in_quotes, F.coalesce(last_open_quote_line, "entry_opener")
    ).otherwise(F.col("linha"))
    return _with_prior_quote_toggles(lines, window).withColumn("start", start_line)


def _split_window() -> WindowSpec:
    return Window.partitionBy("split_number").orderBy("id")


def _with_prior_quote_toggles(steps: DataFrame, order: WindowSpec) -> DataFrame:
    """For each line or split, flag any earlier quote state reset and count the toggles since the last one."""
    steps = steps.withColumn("all_flips", or_zero(F.sum("flips").over(_before(order))))
    toggles_at_last_reset = F.max(F.when(F.col("resets"), F.col("all_flips"))).over(
        _before(order)
    )
    return steps.withColumns(
        {
            "was_reset": toggles_at_last_reset.isNotNull(),
            "flips_before": F.col("all_flips") - or_zero(toggles_at_last_reset),
        }
    )


def _before(order: WindowSpec) -> WindowSpec:
    return order.rowsBetween(Window.unboundedPreceding, -1)


def _merge_continuation_lines(lines: DataFrame) -> DataFrame:
    """Merge lines into one row per record. Lines with no ``start`` or after an unterminated quote stay separate."""
    record_key = ["arquivo", "start"]
    text = F.col("registro")
    is_continuation = F.col("start") < F.col("linha")
    is_multiline = F.col("start").isNotNull()
    continuations = lines.where(is_continuation).withColumn(
        "registro", _strip_trailing_cr(text)
    )
    closing_lines = continuations.where(
        is_well_formed(as_continuation_line("registro"))
    )
    closed_keys = closing_lines.select(*record_key, F.lit(True).alias("closed"))
    fragments = join_groups(lines.where(is_multiline), closed_keys, record_key, "left")
    merged_df = (
        fragments.where(F.col("closed"))
        .groupBy(*record_key)
        .agg(
            F.min_by(F.struct(*_LINEAGE_COLUMNS), "linha").alias("first"),
            F.array_join(
                F.array_sort(F.collect_list(F.struct("linha", text)))["registro"], "\n"
            ).alias("registro"),
        )
    )
    single_line_dfs = [
        lines.where(~is_multiline),
        fragments.where(F.col("closed").isNull()),
    ]
    return union_all(
        [
            merged_df.select("first.*", "registro"),
            *(df.select(*_LINEAGE_COLUMNS, "registro") for df in single_line_dfs),
        ]
    )


def _strip_trailing_cr(text: Column) -> Column:
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)
