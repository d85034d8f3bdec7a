"""Detect benchmark contamination in documents with a prefix-filtered set similarity join.

Each window of a benchmark item is a set of shingles with their offsets. A document span of the same length
matches the window if it shares enough of those shingles, which implies that it has at least one of the
window's rarest shingles (the prefix). Only the prefix is joined; length and positional filters prune the
candidates, and the rest are verified by exact word comparison. See Xiao et al., "Efficient similarity joins
for near duplicate detection" (2008).

Only DataFrame expressions are used. The corpus is scanned once and never shuffled in full: only shingles
that pass a Bloom filter built from the benchmark are shuffled, each with a few words of context.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_sort,
    asc_nulls_first,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    split,
    xxhash64,
    zeroifnull,
)

from tallyflow.llm.documents import document_key, drop_documents
from tallyflow.llm.text import extract_words
from tallyflow.operators.lookup import Lookup
from tallyflow.workspace import checkpoint, measure

# Offsets of the 6-bit fields in a shingle's hash that select which bits to set in a Bloom filter block.
_FILTER_SHIFTS = (40, 46, 52)


@dataclass(frozen=True)
class Decontaminator:
    """Checks documents for overlap with a benchmark that has ``item_id`` and ``text`` columns.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter or
    ``window_words`` is None. A window matches where a document has at least the fraction ``min_containment``
    of its shingles at the same relative offsets; 1 requires an exact match. A document is contaminated when
    matches cover at least the fraction ``min_hit_share`` of its words. The Bloom filter is broadcast and has
    at most ``filter_blocks`` rows of 64 bits. Its size affects only shuffle volume, never the result.
    """

    window_words: int | None = 13
    shingle_words: int = 5
    min_containment: Fraction = Fraction(1)
    min_hit_share: Fraction = Fraction(1, 20)
    filter_blocks: int = 2**20

    def __post_init__(self) -> None:
        if not 0 < self.min_containment <= 1:
            raise ValueError("min_containment must be above 0 and at most 1")

    def overlap(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return each document's ``key``, ``doc_id``, ``n_words``, ``n_hit``, sorted ``items`` and ``contaminated``.

        Null and empty texts have no words, so such items produce no windows. Duplicate rows count as one
        document, while distinct texts with the same or a null id are separate documents. Items with a null id
        count towards ``n_hit`` but are omitted from ``items``. With an empty benchmark every document is clean.
        """
        windows, stats = measure(
            self._windows(benchmark),
            widths=collect_set("width"),
            longest=F.max("length"),
        )
        shingles = windows.withColumn(
            "offset", explode(sequence(lit(0), col("shingles") - 1))
        )
        shingles = shingles.withColumn("shingle", _shingle_at("window", "offset"))
        widths = sorted(stats["widths"]) or [self.shingle_words]
        doc_shingles = checkpoint(
            self._sightings(docs, shingles, widths, stats["longest"] or 0)
        )

        prefixes = Lookup(_select_prefix_shingles(shingles, doc_shingles), ["shingle"])
        matches = _verify_candidates(
            _apply_positional_filter(prefixes.join(_rank_matches(doc_shingles)))
        )
        hit_positions = flatten(
            collect_set(sequence("start", col("start") + col("length") - 1))
        )
        hits = matches.groupBy("key").agg(
            size(array_distinct(hit_positions)).cast("bigint").alias("n_hit"),
            array_sort(array_distinct(flatten(collect_set("items")))).alias("items"),
        )
        word_counts = (
            doc_shingles.filter("position = 0")
            .select("key", col("n_words").cast("bigint"))
            .distinct()
        )
        n_hit = zeroifnull("n_hit")
        threshold = self.min_hit_share
        return word_counts.join(hits, "key", "left").select(
            "key",
            "key.doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            coalesce("items", array()).alias("items"),
            (
                (n_hit > 0)
                & (
                    n_hit * threshold.denominator
                    >= col("n_words") * threshold.numerator
                )
            ).alias("contaminated"),
        )

    def clean(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the uncontaminated rows of ``docs``, preserving all columns."""
        return drop_documents(
            docs, self.overlap(docs, benchmark).filter("contaminated")
        )

    def _windows(self, benchmark: DataFrame) -> DataFrame:
        """Return distinct windows with their items, shingle ``width``, shingle count and ``needed`` match count."""
        items = benchmark.select("item_id", extract_words().alias("words")).filter(
            size("words") > 0
        )
        length = least(size("words"), lit(self.window_words))
        starts = items.withColumn(
            "start", explode(sequence(lit(1), size("words") - length + 1))
        )
        windows = starts.groupBy(F.slice("words", col("start"), length).alias("window"))
        width = least(size("window"), lit(self.shingle_words))
        n_shingles = size("window") - width + 1
        min_overlap = ceil(
            n_shingles
            * self.min_containment.numerator
            / self.min_containment.denominator
        )
        size_columns = {
            "length": size("window"),
            "width": width,
            "shingles": n_shingles,
            "needed": min_overlap,
        }
        return windows.agg(collect_set("item_id").alias("items")).withColumns(
            size_columns
        )

    def _sightings(
        self,
        docs: DataFrame,
        shingles: DataFrame,
        widths: Sequence[int],
        max_length: int,
    ) -> DataFrame:
        """Return document shingles that pass the Bloom filter, plus position 0 so that no document is dropped."""
        block = pmod("shingle", lit(self.filter_blocks)).alias("block")
        mask = expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright(shingle, {shift}) & 63))"
                for shift in _FILTER_SHIFTS
            )
        )
        bloom_filter = shingles.groupBy(block).agg(bit_or(mask).alias("known"))

        tokenized = docs.select(document_key(), extract_words().alias("words"))
        positions = tokenized.withColumn(
            "shingle_width", explode(lit(list(widths)))
        ).withColumn(
            "position",
            explode(
                sequence(lit(0), greatest(size("words") - col("shingle_width"), lit(0)))
            ),
        )
        hashed = positions.withColumn(
            "shingle", _shingle_at("words", "position", "shingle_width")
        )
        joined = hashed.select("*", block).join(
            broadcast(bloom_filter), "block", "left"
        )
        context_start = greatest(
            col("position") + col("shingle_width") - max_length, lit(0)
        )
        context = F.slice(
            "words",
            context_start + 1,
            greatest(col("position") + max_length - context_start, lit(0)),
        )
        doc_shingles = joined.filter(
            (col("known").bitwiseAND(mask) == mask) | (col("position") == 0)
        ).select(
            "key",
            size("words").alias("n_words"),
            "position",
            "shingle",
            context_start.alias("context_start"),
            array_join(context, " ").alias("context"),
        )
        return doc_shingles.distinct()


def _shingle_at(words: str, position: str, width: str = "width") -> Column:
    return xxhash64(F.slice(words, col(position) + 1, col(width)))


def _select_prefix_shingles(shingles: DataFrame, doc_shingles: DataFrame) -> DataFrame:
    """Select enough of each window's rarest shingles to guarantee that every match contains at least one."""
    frequencies = doc_shingles.groupBy("shingle").agg(count("*").alias("frequency"))
    by_frequency = Window.partitionBy("window").orderBy(
        asc_nulls_first("frequency"), "shingle", "offset"
    )
    ranked = shingles.join(frequencies, "shingle", "left").withColumn(
        "rank", row_number().over(by_frequency)
    )
    return ranked.filter("rank <= shingles - needed + 1 AND frequency > 0").drop(
        "rank", "frequency"
    )


def _rank_matches(doc_shingles: DataFrame) -> DataFrame:
    """Add the number of candidate shingles ``before`` and ``after`` each one in its document."""
    doc_window = Window.partitionBy("key")
    rank = row_number().over(doc_window.orderBy("position"))
    return doc_shingles.withColumns(
        {"before": rank - 1, "after": count("*").over(doc_window) - rank}
    )


def _apply_positional_filter(candidates: DataFrame) -> DataFrame:
    """Keep candidates whose window fits in the document and whose overlap upper bound reaches ``needed``."""
    aligned = candidates.withColumn("start", col("position") - col("offset"))
    in_bounds = aligned.filter("start >= 0 AND start + length <= n_words")
    return in_bounds.filter(
        "least(before, offset) + 1 + least(after, shingles - 1 - offset) >= needed"
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Keep candidates with at least ``needed`` matching shingles, comparing words rather than hashes."""

    def is_match(index: Column) -> Column:
        # Spark may evaluate this before the positional filter, so it must not fail on out-of-bounds spans.
        context_index = index + greatest(col("start") - col("context_start"), lit(0))
        return F.slice(split("context", " "), context_index, col("width")) == F.slice(
            "window", index, col("width")
        )

    return candidates.filter(
        size(F.filter(sequence(lit(1), "shingles"), is_match)) >= col("needed")
    )
