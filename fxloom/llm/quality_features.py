"""Text features that separate prose from spam, all-caps text, menus and repetition in any alphabetic language."""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from fxloom.llm.arrays import (
    Ragged,
    apply_in_slices,
    code_points,
    map_characters,
    sanitize_text,
)
from fxloom.llm.shingles import shingle_hashes, word_hashes

_CLASSES = (
    "lower",
    "upper",
    "digit",
    "space",
    "line_break",
    "stop",
    "comma",
    "exclamation",
    "symbol",
)
_REPEAT_NGRAM_SIZES = (1, 2, 5)
_SHORT_WORD_LENGTH = 3
_LONG_WORD_LENGTH = 15

FEATURES = (
    "log_words",
    "few_words",
    *(f"{name}_share" for name in _CLASSES),
    "log_word_length",
    "short_word_share",
    "long_word_share",
    "stutter_share",
    *(f"repeated_{width}_gram_share" for width in _REPEAT_NGRAM_SIZES),
    "repeated_line_share",
)


def _character_class(character: str) -> int:
    if character.isupper():
        name = "upper"
    elif unicodedata.category(character)[0] in "LM":
        name = "lower"
    elif character.isnumeric():
        name = "digit"
    elif character.isspace():
        name = "line_break" if character in "\r\n" else "space"
    else:
        punctuation = {"stop": ".?。", "comma": ",;:，、", "exclamation": "!"}
        name = next(
            (name for name, members in punctuation.items() if character in members),
            "symbol",
        )
    return _CLASSES.index(name)


def _share(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _repeated_share(rows: Ragged) -> np.ndarray:
    return _share(rows.lengths - rows.as_sets().lengths, rows.lengths)


def _character_features(texts: pa.Array) -> dict[str, np.ndarray]:
    characters = code_points(texts.to_pylist())
    classes = map_characters(characters.values, _character_class, np.uint8)
    shares = {
        f"{name}_share": _share(
            characters.sums(classes == class_id, np.int32), characters.lengths
        )
        for class_id, name in enumerate(_CLASSES)
    }
    is_letter = Ragged(classes <= _CLASSES.index("upper"), characters.offsets)
    runs, row_offsets = is_letter.cut(is_letter.changes())
    word_sizes = Ragged(runs.lengths, row_offsets).keep(
        is_letter.values[runs.offsets[:-1]]
    )
    return {
        **shares,
        "log_word_length": np.log1p(
            _share(word_sizes.sums(word_sizes.values), word_sizes.lengths)
        ),
        "short_word_share": _share(
            word_sizes.sums(word_sizes.values <= _SHORT_WORD_LENGTH, np.int64),
            word_sizes.lengths,
        ),
        "long_word_share": _share(
            word_sizes.sums(word_sizes.values >= _LONG_WORD_LENGTH, np.int64),
            word_sizes.lengths,
        ),
    }


def _repetition_features(texts: pa.Array) -> dict[str, np.ndarray]:
    words = word_hashes(texts)
    lines = pc.split_pattern(texts, "\n")
    line_ids = Ragged.of_lengths(
        lines.flatten().dictionary_encode().indices.to_numpy(), lines.value_lengths()
    )
    return {
        "log_words": np.log1p(words.lengths),
        "few_words": 1 / (1 + words.lengths),
        "stutter_share": _share(words.sums(~words.changes(), np.int64), words.lengths),
        **{
            f"repeated_{width}_gram_share": _repeated_share(
                shingle_hashes(words, width)
            )
            for width in _REPEAT_NGRAM_SIZES
        },
        "repeated_line_share": _repeated_share(
            line_ids.keep(pc.binary_length(lines.flatten()).to_numpy() > 0)
        ),
    }


def _extract_features(texts: pa.Array) -> pa.Array:
    features = _character_features(texts) | _repetition_features(texts)
    matrix = np.column_stack([features[name] for name in FEATURES]).astype(np.float32)
    return Ragged(matrix.ravel(), np.arange(len(texts) + 1) * len(FEATURES)).to_arrow()


def text_features(text: Column | str) -> Column:
    """Compute ``FEATURES`` over the whole text. All values are finite, and null text is treated as empty."""
    return apply_in_slices(_extract_features, sanitize_text(text), "array<float>")
