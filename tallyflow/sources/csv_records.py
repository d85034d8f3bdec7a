"""Parse CSV files into records, using each file's own header.

Spark's CSV reader assumes one schema for all files, cannot split a file with multiline values, and
lets a stray quote consume the rest of a file. This module reads files as text, which is splittable. Lines
are merged into records only in files that need it, and only if all their quotes are balanced.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    bool_and,
    coalesce,
    collect_list,
    concat_ws,
    count_if,
    exists,
    explode,
    expr,
    get,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    octet_length,
    replace,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from tallyflow.functions.csv_lines import is_well_formed, split_raw_fields, unquote
from tallyflow.operators.dedup import first_per_key
from tallyflow.operators.lookup import Lookup
from tallyflow.sources.raw_files import BLANK, parse_body_lines, parse_inline_body_lines
from tallyflow.workspace import checkpoint, measure, attach_observation

# Split on line feeds only, to preserve carriage returns inside values.
TEXT_OPTIONS = {"lineSep": "\n"}
# Rejection reasons for a well-formed line or a whole file, and the quarantine columns that record them.
BAD_VALUE = "bad_value"
MISSING_KEY = "missing_key"
MISSING_COLUMN = "missing_column"
QUARANTINE_COLUMNS = ("file_id", "line_no", "reason", "line_text")

_LINE_COLUMNS = ("block", "line_no", "value")
# monotonically_increasing_id() stores a row's position within its partition in the lowest 33 bits.
_POSITION_MASK = 2**33 - 1


def with_file_metadata(text: DataFrame) -> DataFrame:
    """Add each line's file path (``file_id``) and input split start offset (``block``) to a text source."""
    return text.selectExpr(
        "*", "_metadata.file_path AS file_id", "_metadata.file_block_start AS block"
    )


def explode_file_lines(files: DataFrame) -> DataFrame:
    """Explode each file's ``file_lines`` array into one row per line, in the ``with_file_metadata`` format."""
    return (
        files.withColumn("value", explode("file_lines"))
        .drop("file_lines")
        .selectExpr("*", "0L AS block")
    )


def has_balanced_quotes(lines: DataFrame) -> bool:
    """Return whether all files in ``lines`` (from ``with_file_metadata``) are well formed, allowing multiline values.

    Each line with a quote is validated twice: as starting outside a quoted value and as starting inside one. Only
    the results are shuffled, and they are combined in order per block and then per file.
    """
    text = _strip_carriage_return(F.col("value"))
    parity = _quote_parity()
    line_checks = lines.filter(F.col("value").contains('"')).select(
        "file_id",
        "block",
        monotonically_increasing_id().alias("place"),
        parity.alias("odd"),
        is_well_formed(concat_ws("", text, when(parity == 1, '"'))).alias(
            "fits_outside"
        ),
        is_well_formed(concat_ws("", lit('"'), text, when(parity == 0, '"'))).alias(
            "fits_inside"
        ),
    )
    file_checks = _concat_verdicts(
        _concat_verdicts(line_checks, ["file_id", "block"], "place"),
        ["file_id"],
        "block",
    )
    return file_checks.filter("odd = 1 OR NOT fits_outside").isEmpty()


class CsvRecords:
    """CSV parser for lines from ``with_file_metadata``. Extra columns must be file-level metadata and are preserved.

    ``files`` holds each ``file_id`` and its ``header``, which is null if unparseable. With ``multi_line``,
    values may contain line feeds and blank lines may precede the header. Otherwise, the first line is the
    header and every line is a record. ``file_filter`` may join the lines to a list of files to include.

    Every use of ``files`` rescans the lines, so checkpoint it before reusing it.
    """

    def __init__(
        self,
        lines: DataFrame,
        multi_line: bool = True,
        file_filter: Callable[[DataFrame], DataFrame] | None = None,
    ):
        # A block has no more lines than bytes, so line_no increases monotonically within a file. Its gaps depend
        # on how files are assigned to tasks, so the lines are numbered once and materialized.
        numbered = lines.withColumn("line_no", F.col("block") + _position() + 1)
        filtered = file_filter(numbered) if file_filter else numbered
        self._about_file = [
            name for name in filtered.columns if name not in _LINE_COLUMNS
        ]
        materialized, metrics = measure(
            filtered.withColumn("_odd", _quote_parity()), unpaired=F.sum("_odd")
        )
        self._records = header_candidates = materialized
        if multi_line and metrics["unpaired"]:
            self._records, header_candidates = (
                self._join_scattered_lines(materialized)
                if file_filter
                else self._join_lines(materialized)
            )
        self.files = self._describe_files(header_candidates, skip_blank=multi_line)

    def headers(self, is_valid: Column, files: DataFrame | None = None) -> DataFrame:
        """Return the header lines of ``files`` (default: all), with a rejection ``reason`` unless ``is_valid``."""
        files = self.files if files is None else files
        line_cols = {
            "line_no": F.col("header_no"),
            "line_text": array_join("header", ",", ""),
        }
        validated = files.withColumns(
            {**line_cols, "reason": when(~is_valid, MISSING_COLUMN)}
        )
        return validated.drop("header", "header_no")

    def body(
        self, columns: Mapping[str, str] | None = None, files: DataFrame | None = None
    ) -> DataFrame:
        """Parse the non-blank body lines of ``files`` (default: all). Lines with a stray quote are marked malformed."""
        raw_lines = self._records.select(
            "file_id",
            "line_no",
            _strip_carriage_return(F.col("value")).alias("line_text"),
        )
        lines = parse_body_lines(
            self.files if files is None else files, raw_lines, columns
        )
        return lines.filter(
            (F.col("line_no") > F.col("header_no")) & ~F.col("fault").eqNullSafe(BLANK)
        )

    def typed(
        self,
        schema: StructType,
        header_names: Mapping[str, str] | None = None,
        files: DataFrame | None = None,
    ) -> DataFrame:
        """Return ``body`` with a ``row`` struct cast to ``schema``.

        ``header_names`` maps field names to headers where they differ. Columns missing from a file are null.
        Values that cannot be cast are also null, and are reported in ``fault``.
        """
        return _typed(
            lambda columns: self.body(columns, files), schema, header_names
        ).drop("header_no")

    def _describe_files(
        self, header_candidates: DataFrame, skip_blank: bool
    ) -> DataFrame:
        lines = (
            header_candidates.filter(_is_non_empty(F.col("value")))
            if skip_blank
            else header_candidates
        )
        first_lines = first_per_key(lines.filter("block = 0"), ["file_id"], ["line_no"])
        header = _parse_header(
            nullif(_strip_carriage_return(F.col("value")), lit(""))
        ).alias("header")
        return first_lines.select(
            *self._about_file, F.col("line_no").alias("header_no"), header
        )

    def _join_scattered_lines(self, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Apply ``_join_lines`` to lines that a join may have shuffled, sorting only files with unpaired quotes."""
        multiline_files = Lookup(
            lines.filter("_odd = 1").select("file_id").distinct(), ["file_id"]
        )
        by_block = multiline_files.join(lines, "left_semi").repartition(
            "file_id", "block"
        )
        records, header_candidates = self._join_lines(
            checkpoint(by_block.sortWithinPartitions("file_id", "block", "line_no"))
        )
        single_line_records = multiline_files.join(lines.drop("_odd"), "left_anti")
        return single_line_records.unionByName(
            records
        ), single_line_records.unionByName(header_candidates)

    def _join_lines(self, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Merge ``lines`` into records, and return them along with a subset that contains every header.

        Each block must be materialized contiguously and in order. A line ends inside a quoted value if its
        file's running count of lines with an unpaired quote is odd. Only headers and fragments of multiline
        records are shuffled.
        """
        blocks, observation = attach_observation(
            _blocks(lines), plain=count_if(~F.col("may_span"))
        )
        multiline_blocks = Lookup(blocks.filter("may_span"), ["file_id", "block"])
        unpaired, paired = (
            multiline_blocks.join(df, "left").withColumn(
                "so_far", expr("offset + odd_in_partition")
            )
            for df in _count_unpaired_quote_lines(lines)
        )
        starts_in_quotes = expr("(so_far - _odd) % 2 = 1")
        ends_in_quotes = expr("so_far % 2 = 1")
        open_quote = when(starts_in_quotes, '"')
        close_quote = when(ends_in_quotes, '"')
        is_valid = is_well_formed(
            concat_ws(
                "", open_quote, _strip_carriage_return(F.col("value")), close_quote
            )
        )
        # Treat headers as fragments to avoid a separate pass to find them.
        is_fragment = starts_in_quotes | ends_in_quotes | expr("line_no <=> header_no")
        lines_to_check = checkpoint(
            unpaired.union(paired).filter(F.col("may_span") & (is_fragment | ~is_valid))
        )

        is_balanced = bool_and(is_valid) & (F.sum("_odd") % 2 == 0)
        file_checks = Lookup(
            lines_to_check.groupBy("file_id").agg(is_balanced.alias("pairs_up")),
            ["file_id"],
        )
        fragments = file_checks.join(lines_to_check.filter(is_fragment))
        text = array_join(
            sort_array(collect_list(struct("line_no", "value")))["value"], "\n"
        )
        by_record = fragments.filter("pairs_up").groupBy(
            *self._about_file, expr("(so_far + 1) div 2")
        )
        records = by_record.agg(
            F.min("block").alias("block"),
            F.min("line_no").alias("line_no"),
            text.alias("value"),
        )
        columns = (*self._about_file, *_LINE_COLUMNS)
        merged = checkpoint(
            records.select(*columns).union(
                fragments.filter("NOT pairs_up").select(*columns)
            )
        )

        no_multiline = isnull("may_span")
        header_candidates = (
            merged.union(paired.filter(no_multiline).select(*columns))
            if observation.get["plain"]
            else merged
        )
        return (
            paired.filter(no_multiline | ~is_fragment).select(*columns).union(merged),
            header_candidates,
        )


class WholeFiles:
    """CSV parser for small files given as one row each with a ``file_lines`` array, materialized once in that form.

    A file with one record per line is parsed within its row, which avoids line numbering and the header
    lookup and join. The remaining files, counted in ``spanning_count``, must be parsed with ``CsvRecords``.
    """

    def __init__(self, files: DataFrame):
        flagged = files.withColumn(
            "_spanning", exists("file_lines", lambda line: _quote_parity(line) == 1)
        )
        self._files, metrics = measure(flagged, spanning=count_if("_spanning"))
        self.spanning_count = metrics["spanning"]

    def spanning(self) -> DataFrame:
        """Return the files that have a line with an unpaired quote, and so may contain multiline values."""
        return self._files.filter("_spanning").drop("_spanning")

    def typed(
        self, schema: StructType, header_names: Mapping[str, str], file_metadata: Lookup
    ) -> DataFrame:
        """Parse the files that are not ``spanning`` as ``CsvRecords.typed`` does, joined to ``file_metadata``."""
        lines = transform(F.filter("file_lines", _is_non_empty), _strip_carriage_return)
        files = file_metadata.join(
            self._files.filter("NOT _spanning").drop("_spanning")
        ).withColumn("file_lines", lines)
        with_header = files.withColumn("header", _parse_header(get("file_lines", 0)))
        body = F.slice("file_lines", 2, size("file_lines"))
        return _typed(
            lambda columns: parse_inline_body_lines(with_header, body, columns),
            schema,
            header_names,
        ).drop("file_lines")


def _typed(
    parse_body: Callable[[Mapping[str, str]], DataFrame],
    schema: StructType,
    header_names: Mapping[str, str] | None,
) -> DataFrame:
    raw_cols = {
        (header_names or {}).get(name, name): f"_text_{i}"
        for i, name in enumerate(schema.names)
    }
    fields = dict(zip(raw_cols.values(), schema))
    row = struct(
        *(
            F.col(col).try_cast(field.dataType).alias(field.name)
            for col, field in fields.items()
        )
    )
    # Detect cast failures from the resulting struct, so that each value is cast only once.
    cast_failures = array(
        *(
            isnotnull(col) & F.col("row")[field.name].isNull()
            for col, field in fields.items()
        )
    )
    fault = coalesce("fault", when(array_contains(cast_failures, True), BAD_VALUE))
    return (
        parse_body(raw_cols)
        .withColumn("row", row)
        .withColumn("fault", fault)
        .drop("fields", *fields)
    )


def _count_unpaired_quote_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split materialized lines into those with and without an unpaired quote, adding ``odd_in_partition`` to both.

    That column is the partition's running count of unpaired-quote lines. A window would shuffle every line to
    compute it. Instead, filtering out those lines lowers each remaining line's position by exactly that count.
    """
    unpaired = lines.filter("_odd = 1").withColumn("odd_in_partition", _position() + 1)
    paired = lines.withColumn("place", _position()).filter("_odd = 0")
    return unpaired, paired.withColumn(
        "odd_in_partition", F.col("place") - _position()
    ).drop("place")


def _blocks(lines: DataFrame) -> DataFrame:
    """Summarize each block of the materialized lines.

    ``offset`` converts the partition's running count of unpaired-quote lines to the file's. ``may_span`` is
    true if the file has any such lines. ``header_no`` is set only on a file's first block.
    """
    header_no = F.min(
        when((F.col("block") == 0) & _is_non_empty(F.col("value")), F.col("line_no"))
    )
    blocks = (
        lines.withColumns({"source": spark_partition_id(), "place": _position()})
        .groupBy("file_id", "block", "source")
        .agg(
            F.min("place").alias("place"),
            F.sum("_odd").alias("odd"),
            header_no.alias("header_no"),
        )
    )
    unpaired = F.sum("odd")
    by_file = Window.partitionBy("file_id")
    by_partition = Window.partitionBy("source")
    offset = unpaired.over(by_file.orderBy("block")) - unpaired.over(
        by_partition.orderBy("place")
    )
    may_span = unpaired.over(by_file) > 0
    return blocks.select(
        "file_id",
        "block",
        "header_no",
        offset.alias("offset"),
        may_span.alias("may_span"),
    )


def _concat_verdicts(
    checks: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Combine each key's quote validation results as if its text segments were concatenated.

    Every unpaired quote before a segment swaps its ``fits_outside`` and ``fits_inside`` results.
    """
    preceding_unpaired = F.sum("odd").over(
        Window.partitionBy(*keys).orderBy(order_by)
    ) - F.col("odd")
    return (
        checks.withColumn("swapped", preceding_unpaired % 2 == 1)
        .groupBy(*keys)
        .agg(
            expr("sum(odd) % 2 AS odd"),
            expr("bool_and(if(swapped, fits_inside, fits_outside)) AS fits_outside"),
            expr("bool_and(if(swapped, fits_outside, fits_inside)) AS fits_inside"),
        )
    )


def _position() -> Column:
    return monotonically_increasing_id().bitwiseAND(_POSITION_MASK)


def _parse_header(header: Column) -> Column:
    return transform(split_raw_fields(header), unquote)


def _is_non_empty(line: Column) -> Column:
    return ~line.isin("", "\r")


def _quote_parity(line: Column | str = "value") -> Column:
    return (octet_length(line) - octet_length(replace(line, lit('"')))) % 2


def _strip_carriage_return(text: Column) -> Column:
    return when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)
