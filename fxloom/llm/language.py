"""Word-based language identification with backoff to progressively shorter character n-grams.

An in-vocabulary word scores its log relative frequency in each language, or a floor value in languages that
lack it. An out-of-vocabulary (OOV) word scores the mean over its longest n-grams found in the model. A text
scores the sum over its words (Jauhiainen, Lindén and Jauhiainen, 2016).

Words are lower-cased runs of letters with their combining marks. Words and n-grams are stored as 64-bit keys.
"""

import math
import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    element_at,
    exp,
    explode,
    expr,
    get,
    greatest,
    inline,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    log,
    map_from_entries,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from fxloom.functions.arrays import let
from fxloom.llm.arrays import (
    HASH_BASE,
    Ragged,
    apply_in_slices,
    code_points,
    find_sorted_indices,
    map_characters,
    sanitize_text,
    hash_rows,
    iter_slices,
    to_struct_array,
)
from fxloom.llm.lookups import Narrow
from fxloom.operators.partitioning import lookup_join
from fxloom.runtime import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000
MAX_ENTRIES = 1_000_000

_NGRAM_SIZES = (4, 3, 2, 1)
# Sentinel feature size for whole words, which are looked up before n-grams.
_WHOLE_WORD = 0
_FEATURE_SIZES = (_WHOLE_WORD, *_NGRAM_SIZES)
# A feature missing from a language is treated as this many times rarer than the rarest entry in any language.
_UNSEEN_PENALTY = 2.0
# Significance level: a text is foreign only if its OOV count is less likely than this for a text in the language.
_FOREIGN_PROBABILITY = 1e-6
_SPACE = ord(" ")
# Sampling one text in this many is enough to find the join keys that need salting. This does not affect scores.
_PROBE_STEP = 100
_SCORES_SCHEMA = (
    "struct<totals: array<double>, n_words: bigint, rest: string, n_rest: bigint>"
)


def _normalize_character(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _SPACE
    )


def _words(texts: pa.Array) -> tuple[Ragged, Ragged]:
    """Tokenize texts into a vocabulary of space-terminated words and each text's sequence of vocabulary indices."""
    characters = code_points([f"{text} " for text in texts.to_pylist()])
    normalized = map_characters(characters.values, _normalize_character, np.uint32)
    tokens, text_offsets = Ragged(normalized, characters.offsets).cut(
        np.roll(normalized == _SPACE, 1)
    )
    vocabulary, word_ids = tokens.distinct_rows()
    has_letter = vocabulary.sums(map_characters(vocabulary.values, str.isalpha, bool))
    return vocabulary, Ragged(word_ids, text_offsets).keep(has_letter[word_ids])


def _feature_keys(words: Ragged, size: int) -> Ragged:
    """Hash each word or its n-grams. Words are padded with a space at both ends for n-grams of size two or more."""
    if size == _WHOLE_WORD:
        return Ragged(hash_rows(words), np.arange(len(words) + 1))
    padded = np.concatenate((np.full(size - 1, _SPACE, np.uint64), words.values)) + 1
    keys = np.zeros(len(words.values), np.uint64)
    for shift in range(size):
        keys = keys * HASH_BASE + padded[shift : shift + len(keys)]
    return Ragged(keys, words.offsets).keep(
        words.places() >= size - 2 if size > 1 else words.values != _SPACE
    )


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for row_slice in iter_slices(texts):
                vocabulary, word_ids = _words(texts[row_slice])
                word_counts = np.bincount(word_ids.values, minlength=len(vocabulary))
                for size in _FEATURE_SIZES:
                    features = _feature_keys(vocabulary, size)
                    encoded = pa.array(
                        features.values.view(np.int64)
                    ).dictionary_encode()
                    counts = np.bincount(
                        encoded.indices.to_numpy(), features.spread(word_counts)
                    ).astype(np.int64)
                    labels = {
                        "lang": pa.repeat(language, len(counts)),
                        "size": np.full(len(counts), size, np.int32),
                    }
                    yield pa.record_batch(
                        {**labels, "key": encoded.dictionary, "n": counts}
                    ).filter(counts > 0)


def count_features(
    docs: DataFrame, text_column: str = "text", language_column: str = "lang"
) -> DataFrame:
    """Count the occurrences (``n``) of each word or n-gram (``size``, ``key``) per ``lang`` over all labelled texts.

    Rows without a language or text are ignored, and duplicate rows are counted each time. Counts from
    separate corpora can be summed.
    """
    labelled = docs.select(
        col(language_column).cast("string").alias("lang"),
        sanitize_text(text_column).alias("text"),
    )
    partial_counts = labelled.dropna().mapInArrow(
        _count_features, "lang string, size int, key bigint, n bigint"
    )
    return partial_counts.groupBy("lang", "size", "key").agg(F.sum("n").alias("n"))


def build_frequency_table(counts: DataFrame) -> DataFrame:
    """Add each feature's ``log_frequency``, relative to the total count for its language and size."""
    totals = materialize(counts.groupBy("lang", "size").agg(F.sum("n").alias("total")))
    n_languages = totals.select("lang").distinct().count()
    if n_languages > MAX_LANGUAGES:
        raise ValueError(
            f"the labels name {n_languages} languages; at most {MAX_LANGUAGES} are supported"
        )
    joined = counts.join(broadcast(totals), ["lang", "size"])
    return joined.select(
        "lang", "size", "key", "n", log(col("n") / col("total")).alias("log_frequency")
    )


def build_model_table(counts: DataFrame, max_entries: int = MAX_ENTRIES) -> DataFrame:
    """Select the most frequent words and n-grams from ``build_frequency_table`` for every task to keep in memory.

    The result has at most ``max_entries`` rows, with an equal quota per feature size. A key is included with all its
    languages or not at all, and ties at the cutoff are excluded. The limit affects where a key is looked up, not scores.
    """
    key_count = F.sum("n").over(Window.partitionBy("size", "key"))
    frequencies = materialize(
        build_frequency_table(counts).withColumn("uses", key_count)
    )
    # A corpus of N words has fewer than sqrt(2N) distinct counts, so these window partitions are small.
    histogram = frequencies.groupBy("size", "uses").agg(F.count("*").alias("entries"))
    running_total = F.sum("entries").over(
        Window.partitionBy("size").orderBy(desc("uses"))
    )
    within_limit = histogram.withColumn(
        "fits", running_total <= max_entries // len(_FEATURE_SIZES)
    ).filter("fits")
    cutoffs = within_limit.groupBy("size").agg(F.min("uses").alias("least"))
    return (
        frequencies.join(broadcast(cutoffs), "size")
        .filter("uses >= least")
        .select("lang", "size", "key", "log_frequency")
    )


@dataclass(frozen=True)
class _Entries:
    """Lookup index for one feature size, mapping each sorted key to its languages and their gains over the floor."""

    keys: np.ndarray
    languages: Ragged
    gains: Ragged

    @classmethod
    def of(cls, table: pa.Table) -> "_Entries":
        keys = table["key"].to_numpy().view(np.uint64)
        order = np.argsort(keys, kind="stable")
        unique_keys, lengths = np.unique(keys, return_counts=True)
        language_ids = table["language"].to_numpy()
        gains = table["gain"].to_numpy()
        return cls(
            unique_keys,
            Ragged.of_lengths(language_ids[order], lengths),
            Ragged.of_lengths(gains[order], lengths),
        )


def _decode_code_points(characters: Ragged) -> pa.Array:
    return pa.array(
        [row.tobytes().decode("utf-32-le") for row in characters], pa.string()
    )


def _lookup_word_gains(
    held: dict[int, _Entries], vocabulary: Ragged
) -> list[np.ndarray]:
    """Return parallel arrays of word id, language id and gain, using the first feature size that matches each word."""
    matches = []
    pending_ids = np.arange(len(vocabulary))
    for size, entries in held.items():
        features = _feature_keys(vocabulary.take(pending_ids), size)
        indices = find_sorted_indices(entries.keys, features.values)
        hits = Ragged(indices, features.offsets).keep(indices >= 0)
        gains = entries.gains.take(hits.values)
        word_indices = gains.spread(hits.owners())
        language_ids = entries.languages.take(hits.values).values
        matches.append(
            (
                pending_ids[word_indices],
                language_ids,
                gains.values / hits.lengths[word_indices],
            )
        )
        pending_ids = pending_ids[hits.lengths == 0]
    return [np.concatenate(arrays) for arrays in zip(*matches)]


def _score_texts(
    held: dict[int, _Entries], n_languages: int, texts: pa.Array
) -> pa.StructArray:
    """Sum each text's gains per language, and concatenate its unmatched words into ``rest``."""
    vocabulary, word_ids = _words(texts)
    matched_ids, language_ids, gains = _lookup_word_gains(held, vocabulary)
    totals = np.zeros((len(texts), n_languages))
    for language_id in range(n_languages):
        mask = language_ids == language_id
        totals[:, language_id] = word_ids.sums(
            np.bincount(matched_ids[mask], gains[mask], len(vocabulary))[
                word_ids.values
            ],
            float,
        )
    unmatched = word_ids.keep(
        (np.bincount(matched_ids, minlength=len(vocabulary)) == 0)[word_ids.values]
    )
    return to_struct_array(
        totals=Ragged.of_lengths(
            totals.ravel(), np.full(len(texts), n_languages)
        ).to_arrow(),
        n_words=word_ids.lengths,
        rest=_decode_code_points(
            vocabulary.take(unmatched.values).joined(unmatched.offsets)
        ),
        n_rest=unmatched.lengths,
    )


def _count_words(texts: pa.Array) -> pa.ListArray:
    vocabulary, tokens = _words(texts)
    pairs, counts = np.unique(
        tokens.owners() * len(vocabulary) + tokens.values, return_counts=True
    )
    text_indices, word_ids = np.divmod(pairs, len(vocabulary))
    word_counts = to_struct_array(
        word=_decode_code_points(vocabulary).take(word_ids),
        key=hash_rows(vocabulary).view(np.int64)[word_ids],
        n=counts,
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(text_indices, np.arange(len(texts) + 1)).astype(np.int32),
        word_counts,
    )


def _explode_unmatched_words(scores: DataFrame) -> DataFrame:
    """Explode ``rest`` into each distinct space-terminated ``word`` per ``row``, with its ``key`` and count ``n``."""
    word_counts = apply_in_slices(
        _count_words, "rest", "array<struct<word: string, key: bigint, n: bigint>>"
    )
    return scores.filter("n_rest > 0").select("row", inline_outer(word_counts))


def _ngram_keys(words: pa.Array) -> pa.StructArray:
    characters = code_points(words.to_pylist())
    return to_struct_array(
        **{
            f"size{size}": _feature_keys(characters, size).to_arrow()
            for size in _NGRAM_SIZES
        }
    )


def _add_scores(totals: Column, increments: Column) -> Column:
    return coalesce(zip_with(totals, increments, lambda x, y: x + y), totals)


class LanguageModel:
    """A model built from ``count_features`` output. Tasks keep up to ``max_entries`` in memory; the rest are joined."""

    def __init__(self, counts: DataFrame, max_entries: int = MAX_ENTRIES) -> None:
        counts = materialize(counts)
        frequencies = build_frequency_table(counts)
        aggregates = F.count("*").alias("entries"), F.min("log_frequency").alias(
            "rarest"
        )
        # Good-Turing estimate: the fraction of words that occur once approximates the OOV rate (Good, 1953).
        oov_rate = ((count_if(col("n") == 1) + 1) / (F.sum("n") + 2)).alias("novelty")
        groups = (
            frequencies.groupBy("lang", "size").agg(*aggregates, oov_rate).collect()
        )
        self.languages = sorted({group.lang for group in groups})
        self._novelty = [
            group.novelty for group in sorted(groups) if group.size == _WHOLE_WORD
        ]
        self._rarest = [
            min((g.rarest for g in groups if g.size == size), default=0.0)
            for size in sorted(_FEATURE_SIZES)
        ]
        self._gains = self._as_gains(frequencies)
        model_table = self._as_gains(build_model_table(counts, max_entries)).toArrow()
        self._held = {
            size: _Entries.of(model_table.filter(pc.field("size") == size))
            for size in _FEATURE_SIZES
        }
        n_entries = {
            size: sum(group.entries for group in groups if group.size == size)
            for size in _FEATURE_SIZES
        }
        self._joined_sizes = {
            size
            for size in _FEATURE_SIZES
            if len(self._held[size].gains.values) < n_entries[size]
        }

    def identify_rows(
        self,
        docs: DataFrame,
        keys: Sequence[Column | str],
        text_column: str = "text",
        require_fit: bool = False,
    ) -> DataFrame:
        """Return each row's ``keys`` and a ``guess``: the full text's most likely ``lang`` and a ``score`` from 0 to 1.

        The score is that language's probability among the trained languages, times the fraction of words that the
        model at least partly recognises, so an unknown script scores 0. Ties are broken by language name. A text
        that is null or has no letters is ``und`` with score 0, as is every text if the model is empty. Keys may be
        null or duplicated. Only words missing from the in-memory table are shuffled, never the texts.

        With ``require_fit``, a text also scores 0 if its OOV rate is implausibly high for that language.
        """
        if not self._joined_sizes:
            return docs.select(
                *keys, self.identify(text_column, require_fit).alias("guess")
            )
        score_expr = self._in_tasks(sanitize_text(text_column), [_WHOLE_WORD])
        scored = docs.select(struct(*keys).alias("keys"), score_expr.alias("tally"))
        frequent_scores = materialize(
            scored.select(monotonically_increasing_id().alias("row"), "keys", "tally.*")
        )
        rare_scores = materialize(self._join_words(frequent_scores))
        if self._joined_sizes == {_WHOLE_WORD}:
            ngram_scores = rare_scores.filter("n_rest > 0").select(
                "row", self._in_tasks("rest", _NGRAM_SIZES).alias("grams")
            )
        else:
            ngram_scores = self._join_grams(rare_scores)
        rare_structs = rare_scores.select(
            "row", struct("totals", "n_rest").alias("rare")
        )
        joined = frequent_scores.join(rare_structs, "row", "left").join(
            ngram_scores, "row", "left"
        )
        totals = _add_scores(col("totals"), col("rare.totals"))
        word_scores = struct(
            totals.alias("totals"),
            "n_words",
            coalesce("rare.n_rest", lit(0)).alias("n_rest"),
        )
        return joined.select(
            "keys.*", self._guess(word_scores, col("grams"), require_fit).alias("guess")
        )

    def identify(self, text: Column | str, require_fit: bool = False) -> Column:
        """Return the ``guess`` of ``identify_rows`` as a column expression. The whole model must be in memory."""
        if self._joined_sizes:
            raise ValueError(
                "the model is larger than what the tasks hold, so it needs a join: use identify_rows"
            )
        if not self.languages:
            return struct(lit(UNDETERMINED).alias("lang"), lit(0.0).alias("score"))
        word_scores = self._in_tasks(sanitize_text(text), [_WHOLE_WORD])
        return self._guess(
            word_scores, self._in_tasks(word_scores["rest"], _NGRAM_SIZES), require_fit
        )

    def _as_gains(self, frequencies: DataFrame) -> DataFrame:
        language_id = (
            array_position(lit(self.languages).cast("array<string>"), col("lang")) - 1
        )
        gain = (
            col("log_frequency")
            - get(lit(self._rarest), "size")
            + math.log(_UNSEEN_PENALTY)
        )
        return frequencies.select(
            "size",
            "key",
            language_id.cast("smallint").alias("language"),
            gain.cast("float").alias("gain"),
        )

    def _in_tasks(self, text: Column | str, sizes: Sequence[int]) -> Column:
        kernel = partial(
            _score_texts,
            {size: self._held[size] for size in sizes},
            len(self.languages),
        )
        return apply_in_slices(kernel, text, _SCORES_SCHEMA)

    def _totals(self) -> Column:
        """Aggregate into a dense array over all languages. Expects at most one ``gain`` per ``language``."""
        entries = collect_list(
            when(isnotnull("language"), struct(col("language").cast("int"), "gain"))
        )
        language_ids = sequence(lit(0), lit(len(self.languages) - 1))
        gains = map_from_entries(entries)
        return let(
            gains,
            lambda gain_map: transform(
                language_ids, lambda i: coalesce(gain_map[i], lit(0.0))
            ),
        )

    def _join_words(self, scores: DataFrame) -> DataFrame:
        """Score the words in ``rest`` by joining to the full vocabulary. The output ``rest`` contains the OOV words."""
        sampled_words = _explode_unmatched_words(
            scores.filter(pmod(xxhash64("row"), _PROBE_STEP) == 0)
        )
        estimated_counts = sampled_words.groupBy("key").agg(
            (F.count("*") * _PROBE_STEP).alias("count")
        )
        word_gains = self._gains.filter(col("size") == _WHOLE_WORD).drop("size")
        joined = lookup_join(
            _explode_unmatched_words(scores),
            word_gains,
            ["key"],
            "left",
            counts=estimated_counts,
        )
        is_oov = isnull("language")
        oov_words = collect_list(when(is_oov, expr("repeat(word, int(n))")))
        by_language = joined.groupBy("row", "language").agg(
            F.sum(col("n") * col("gain").cast("double")).alias("gain"),
            array_join(sort_array(oov_words), "").alias("rest"),
            F.sum(when(is_oov, col("n")).otherwise(0)).alias("n_rest"),
        )
        oov_aggregates = F.max("rest").alias("rest"), F.sum("n_rest").alias("n_rest")
        return by_language.groupBy("row").agg(
            self._totals().alias("totals"), *oov_aggregates
        )

    def _join_grams(self, scores: DataFrame) -> DataFrame:
        """Score the words in ``rest`` by joining to all n-grams, using each word's longest matching n-grams."""
        fields = ", ".join(f"size{size}: array<bigint>" for size in _NGRAM_SIZES)
        word_counts = materialize(_explode_unmatched_words(scores).drop("key"))
        keys = apply_in_slices(_ngram_keys, "word", f"struct<{fields}>")
        keyed_words = word_counts.select("word").distinct().withColumn("keys", keys)
        keys_by_size = (
            struct(lit(size).alias("size"), col(f"keys.size{size}").alias("keys"))
            for size in _NGRAM_SIZES
        )
        # Replace the word with a digest, since exploding would otherwise copy the word once per character.
        digest = _hash_text("word").alias("digest")
        ngrams = keyed_words.select(digest, "keys").select(
            "digest", inline(array(*keys_by_size))
        )
        ngrams = ngrams.select("digest", "size", explode("keys").alias("key"))
        ngram_gains = self._gains.filter(col("size") != _WHOLE_WORD).groupBy(
            "key", "size"
        )
        ngram_gains = materialize(
            ngram_gains.agg(collect_list(struct("language", "gain")).alias("gains"))
        )
        hits = lookup_join(ngrams, ngram_gains, ["key", "size"]).select(
            "digest", "size", posexplode("gains")
        )
        sums = hits.groupBy("digest", "size", "col.language").agg(
            F.sum("col.gain").alias("gain"), count_if(col("pos") == 0).alias("n_hits")
        )
        is_longest = col("size") == F.max("size").over(Window.partitionBy("digest"))
        mean = col("gain") / F.sum("n_hits").over(Window.partitionBy("digest"))
        mean_gains = (
            sums.withColumn("longest", is_longest)
            .filter("longest")
            .select("digest", "language", mean.alias("gain"))
        )
        joined = lookup_join(
            word_counts.select("row", "n", digest),
            materialize(mean_gains),
            ["digest"],
            "left",
        )
        by_language = joined.groupBy("row", "language").agg(
            expr("sum(n * gain) as gain"),
            expr("sum(if(language is null, n, 0)) as n_rest"),
        )
        ngram_scores = struct(
            self._totals().alias("totals"), F.sum("n_rest").alias("n_rest")
        )
        return by_language.groupBy("row").agg(ngram_scores.alias("grams"))

    def _is_foreign(
        self, language_position: Column, n_oov: Column, n_words: Column
    ) -> Column:
        """Check whether the OOV rate is closer to 1 than to the expected rate at the 1-based ``language_position``.

        The excess must also be significant under the Chernoff bound, so a few words are never enough. Texts from
        the training data have no OOV words.
        """
        expected_rate = element_at(lit(self._novelty), language_position)
        oov_rate = n_oov / greatest(n_words, lit(1))
        terms = (n_oov, oov_rate / expected_rate), (
            n_words - n_oov,
            (1 - oov_rate) / (1 - expected_rate),
        )
        log_likelihood_ratio = sum(
            when(count > 0, count * log(ratio)).otherwise(0.0) for count, ratio in terms
        )
        return (oov_rate > (1 + expected_rate) / 2) & (
            log_likelihood_ratio > -math.log(_FOREIGN_PROBABILITY)
        )

    def _guess(self, words: Column, ngrams: Column, require_fit: bool) -> Column:
        """Predict the language from a text's word scores and the n-gram scores of its OOV words, which may be null."""

        def predict(scores: Column) -> Column:
            totals = scores["totals"]
            n_words = scores["n_words"]
            argmax = array_position(totals, array_max(totals)).cast("int")
            ratios = let(
                array_max(totals),
                lambda max_total: transform(totals, lambda x: exp(x - max_total)),
            )
            normalizer = aggregate(ratios, lit(0.0), lambda acc, ratio: acc + ratio)
            confidence = (
                (n_words - scores["n_unknown"]) / greatest(n_words, lit(1)) / normalizer
            )
            if require_fit:
                confidence = when(
                    self._is_foreign(argmax, scores["n_unseen"], n_words), 0.0
                ).otherwise(confidence)
            return struct(
                when(n_words > 0, element_at(lit(self.languages), argmax))
                .otherwise(UNDETERMINED)
                .alias("lang"),
                confidence.alias("score"),
            )

        combined_scores = struct(
            _add_scores(words["totals"], ngrams["totals"]).alias("totals"),
            words["n_words"].alias("n_words"),
            words["n_rest"].alias("n_unseen"),
            coalesce(ngrams["n_rest"], lit(0)).alias("n_unknown"),
        )
        return let(combined_scores, predict)


def _hash_text(text: Column | str) -> Column:
    return unhex(sha2(sanitize_text(text), 256))


def train_model(
    docs: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    max_entries: int = MAX_ENTRIES,
) -> LanguageModel:
    return LanguageModel(
        count_features(docs, text_column, language_column), max_entries
    )


def filter_identified_documents(
    docs: DataFrame,
    model: LanguageModel,
    text_column: str = "text",
    min_score: float = 0.5,
) -> DataFrame:
    """Keep the documents whose language is identified with a score above ``min_score``, preserving their columns.

    Texts with an implausibly high OOV rate for that language are dropped, even if written in a known script.
    An empty model cannot identify any language, so it rejects only texts with no letters.
    """
    if not model.languages:
        return docs.filter(col(text_column).rlike(r"\p{L}"))
    predictions = model.identify_rows(
        docs, [_hash_text(text_column).alias("digest")], text_column, require_fit=True
    )
    low_confidence = predictions.filter(col("guess.score") <= min_score)
    # A SHA-256 digest is the size of four 64-bit ids.
    rejected = Narrow.store(low_confidence.select("digest").distinct(), weight=lit(4))
    if not rejected.n_rows:
        return docs
    return docs.join(
        rejected.lookup,
        _hash_text(docs[text_column]) == rejected.rows["digest"],
        "left_anti",
    )
