"""Detect benchmark contamination in training text by winnowing, using only Spark expressions.

Within each sliding window of words, the k-gram with the smallest hash is a fingerprint (Schleimer, Wilkerson and
Aiken, 2003). The selection depends only on that window, so two texts that share the window share its fingerprint.
Documents and benchmark items are joined on their fingerprints, and each match is extended word by word in both
directions. The result is exact: hashes only generate candidates, which are verified by comparing the words.

The first pass joins on hashes alone. Only the candidate documents are fingerprinted again with the context words
around each fingerprint, which avoids shuffling full text even if the benchmark is too large to broadcast.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_position,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    get,
    greatest,
    inline_outer,
    least,
    lit,
    reverse,
    sequence,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from fxloom.functions.arrays import empty_array, let
from fxloom.llm.expressions import lower_ascii, sliding_reduce, span
from fxloom.llm.lookups import Narrow, exclude_ids
from fxloom.operators.partitioning import lookup_join
from fxloom.runtime import materialize, materialize_with_metric

# All ASCII characters except digits and lowercase letters.
_WORD_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_POSITION_BITS = 32


def split_words(text: Column | str) -> Column:
    """Split into words of ASCII letters, digits and non-ASCII characters, lowercasing A-Z. Null yields no words."""
    return array_remove(
        split(lower_ascii(coalesce(text, lit(""))), _WORD_SEPARATOR_PATTERN), ""
    )


def winnow(words: Column, width: int) -> Column:
    """Select fingerprints (one-based ``place`` and ``hash``) so that every window of ``width`` words contains one."""
    gram_size = width // 2 + 1

    def pack_sort_key(gram_hash: Column, index: Column) -> Column:
        # The index in the low bits breaks ties by picking the leftmost k-gram, regardless of the window's offset.
        return shiftleft(gram_hash, _POSITION_BITS).bitwiseOR(index)

    def select_fingerprints(hashes: Column) -> Column:
        def to_fingerprint(min_key: Column) -> Column:
            index = min_key.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
            return struct((index + 1).alias("place"), hashes[index].alias("hash"))

        min_keys = sliding_reduce(
            transform(hashes, pack_sort_key), width - gram_size + 1, least
        )
        return transform(array_distinct(min_keys), to_fingerprint)

    gram_hashes = sliding_reduce(
        transform(words, lambda word: xxhash64(word)), gram_size, xxhash64
    )
    return when(size(words) >= width, let(gram_hashes, select_fingerprints))


def _explode_fingerprints(
    df: DataFrame, widths: Sequence[int], row_width: Column | None = None
) -> DataFrame:
    """Emit a row per fingerprint of ``words`` for all ``widths``, or only ``row_width``; a null hash if none exist."""
    winnowed = (
        when(
            lit(True) if row_width is None else row_width == w, winnow(col("words"), w)
        )
        for w in widths
    )
    fingerprinted = df.withColumn(
        "fingerprints", flatten(array_compact(array(*winnowed)))
    )
    # An inner explode would make Spark add a filter that computes the fingerprints a second time.
    return fingerprinted.select(*df.columns, inline_outer("fingerprints"))


def _common_prefix_length(left: str, right: str) -> Column:
    """Return the length of the common prefix of two word arrays."""
    is_equal = zip_with(left, right, lambda a, b: a.eqNullSafe(b))
    return (array_position(concat(is_equal, array(lit(False))), False) - 1).cast("int")


def _positions_to_spans(positions: Column) -> Column:
    """Merge sorted, distinct positions into contiguous spans."""
    firsts = F.filter(
        positions, lambda pos, i: ~get(positions, i - 1).eqNullSafe(pos - 1)
    )
    lasts = F.filter(
        positions, lambda pos, i: ~get(positions, i + 1).eqNullSafe(pos + 1)
    )
    return zip_with(firsts, lasts, lambda first, last: span(first, last + 1))


@dataclass(frozen=True)
class Decontaminator:
    """Detect and filter documents that overlap with benchmark items.

    A word is a *hit* if it is part of a match with ``window`` consecutive words of an item, or with an entire
    shorter item. A document is contaminated if it has hits and they make up at least ``min_share`` of its words.
    """

    window: int = 13
    min_share: float = 0.05

    def __post_init__(self) -> None:
        if self.window < 1:
            raise ValueError("a window has at least one word")

    def scan(
        self,
        docs: DataFrame,
        items: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> DataFrame:
        """Return ``n_words``, ``n_hit``, ``item_ids`` (sorted as strings), ``spans`` and ``contaminated`` per id.

        ``items`` has columns ``item_id`` and ``text``. Spans are zero-based, end-exclusive ranges of matched words.
        Null text has no words. Rows that share an id must be exact duplicates, and rows with a null id are
        dropped. An item with a null id still produces hits but is omitted from ``item_ids``.
        """
        texts = docs.select(
            col(id_column).alias("id"), col(text_column).alias("text")
        ).dropna(subset="id")
        index, widths = self._index(items)
        item_hashes = Narrow.store(
            index.select("hash", lit(True).alias("indexed")).distinct()
        )

        def compute_fingerprints(df: DataFrame) -> DataFrame:
            tokenized = df.select("id", split_words("text").alias("words"))
            return _explode_fingerprints(
                tokenized.withColumn("n_words", size("words").cast("bigint")), widths
            )

        probed = item_hashes.attach(
            compute_fingerprints(texts).select("id", "n_words", "hash"), "hash", "left"
        )
        screened = materialize(
            probed.groupBy("id").agg(
                *(F.max(name).alias(name) for name in ("n_words", "indexed"))
            )
        )
        candidates = texts.join(
            Narrow.store(screened.filter("indexed").select("id")).lookup,
            "id",
            "left_semi",
        )
        anchors = compute_fingerprints(candidates).select(
            "id", "hash", "place", *self._surroundings("before", "after")
        )
        anchors = materialize(item_hashes.attach(anchors, "hash"))
        hits = self._extend(lookup_join(anchors, index, ["hash"]))

        cutoff = Fraction(self.min_share).limit_denominator(1_000_000)
        n_hit = coalesce(array_size("places"), lit(0)).cast("bigint")
        return screened.join(hits, "id", "left").select(
            col("id").alias(id_column),
            "n_words",
            n_hit.alias("n_hit"),
            coalesce("item_ids", empty_array("string")).alias("item_ids"),
            coalesce(
                _positions_to_spans(col("places")),
                empty_array("struct<start: int, end: int>"),
            ).alias("spans"),
            (
                (n_hit > 0)
                & (n_hit * cutoff.denominator >= col("n_words") * cutoff.numerator)
            ).alias("contaminated"),
        )

    def keep_clean(
        self,
        docs: DataFrame,
        items: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> DataFrame:
        """Drop contaminated documents and rows with a null id, preserving the input columns."""
        contaminated = self.scan(docs, items, id_column, text_column).filter(
            "contaminated"
        )
        return exclude_ids(docs, contaminated.select(id_column), id_column)

    def _index(self, items: DataFrame) -> tuple[DataFrame, list[int]]:
        """Return the items' fingerprints with their context words, and the window widths used for winnowing.

        An item shorter than ``window`` uses the largest power of two that fits, so documents only need to be
        winnowed at a few widths.
        """
        tokenized = items.select(
            col("item_id").cast("string"), split_words("text").alias("words")
        ).filter("size(words) > 0")
        allowed_widths = [
            self.window,
            *(1 << power for power in range(self.window.bit_length())),
        ]
        item_width = array_max(
            F.filter(lit(allowed_widths), lambda width: width <= size("words"))
        )
        with_widths = tokenized.withColumns(
            {"run": item_width, "needed": least(size("words"), lit(self.window))}
        )
        materialized, widths = materialize_with_metric(with_widths, collect_set("run"))
        widths = sorted(widths or [self.window])
        exploded = _explode_fingerprints(materialized, widths, col("run"))
        return (
            materialize(
                exploded.select(
                    "hash", "item_id", "needed", *self._surroundings("lead", "rest")
                )
            ),
            widths,
        )

    def _surroundings(self, before_alias: str, after_alias: str) -> list[Column]:
        """Return the words before a fingerprint (nearest first) and from it onward, each limited to one window."""
        start = greatest(col("place") - (self.window - 1), lit(1))
        return [
            reverse(F.slice("words", start, col("place") - start)).alias(before_alias),
            F.slice("words", col("place"), self.window).alias(after_alias),
        ]

    @staticmethod
    def _extend(anchors: DataFrame) -> DataFrame:
        """Extend anchors into matches and return the sorted hit positions (``places``) and ``item_ids`` per id."""
        match_bounds = {
            "first": col("place") - 1 - _common_prefix_length("before", "lead"),
            "last": col("place") - 2 + _common_prefix_length("after", "rest"),
        }
        matches = anchors.withColumns(match_bounds).filter("last - first + 1 >= needed")
        grouped = matches.groupBy("id").agg(
            collect_set(struct("first", "last")).alias("runs"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
        positions = flatten(
            transform("runs", lambda bounds: sequence(bounds["first"], bounds["last"]))
        )
        return grouped.select(
            "id", "item_ids", sort_array(array_distinct(positions)).alias("places")
        )
