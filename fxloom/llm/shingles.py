"""Convert texts to sequences of word hashes and sets of hashed word shingles."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from fxloom.llm.arrays import HASH_BASE, Ragged, mix64

SHINGLE_WORDS = 5


def word_hashes(texts: pa.Array) -> Ragged:
    """Return the 64-bit hash of each word, after lowercasing ASCII letters and splitting on ASCII whitespace."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = tokens.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary())
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary.to_numpy(False)),
        np.uint64,
        len(vocabulary),
    )
    is_word = pc.binary_length(vocabulary).to_numpy() > 0
    token_ids = encoded.indices.to_numpy()
    return Ragged.of_lengths(hashes[token_ids], tokens.value_lengths().to_numpy()).keep(
        is_word[token_ids]
    )


def shingle_hashes(words: Ragged, width: int) -> Ragged:
    """Hash each sliding window of ``width`` words, in order. Shorter rows yield one shingle; empty rows yield none."""
    if width < 1:
        raise ValueError("a shingle has at least one word")
    padding = width - 1
    padded = np.zeros(len(words.values) + padding * (len(words) + 1), np.uint64)
    positions = np.arange(len(words.values)) + padding * words.owners()
    padded[positions] = words.values
    rolling_hashes = np.zeros(len(padded) - padding, np.uint64)
    for shift in range(width):
        rolling_hashes *= HASH_BASE
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]
    is_valid_start = words.places() <= words.spread(
        np.maximum(words.lengths - width, 0)
    )
    return Ragged(mix64(rolling_hashes[positions]), words.offsets).keep(is_valid_start)


def shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS) -> Ragged:
    return shingle_hashes(word_hashes(texts), width).as_sets()
