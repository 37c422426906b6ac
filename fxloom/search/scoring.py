"""Score a block of questions against a block of chunks within a single task.

Both blocks are Arrow tables with ``id`` and ``vector`` columns. A task emits only each question's top-k chunks.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Added to the product of the norms, so that a zero vector scores 0 instead of dividing by zero.
NORM_EPSILON = 1e-9
HIT_SCHEMA = "question_id bigint, chunk_id bigint, score double"

Hits = tuple[np.ndarray, np.ndarray, np.ndarray]
Scorer = Callable[[pa.Table, pa.Table, int], Iterator[Hits]]

# These batch sizes limit each matrix in a task to a few dozen megabytes.
_QUESTION_BATCH_SIZE = 512
_CHUNK_BATCH_SIZE = 4096
_TERM_BATCH_SIZE = 1024


def matrices(
    rows: pa.Table | pa.RecordBatch,
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Group non-null, finite vectors by dimension, returning the row indices and a float64 matrix for each."""
    dims = pc.list_value_length(rows["vector"]).fill_null(-1).to_numpy()
    matrices_by_dim = {}
    for dim in np.unique(dims[dims >= 0]).tolist():
        row_indices = np.flatnonzero(dims == dim)
        values = pc.list_flatten(rows["vector"].take(row_indices)).to_numpy(
            zero_copy_only=False
        )
        vectors = values.astype(np.float64).reshape(len(row_indices), dim)
        finite_mask = np.isfinite(vectors).all(axis=1)
        if finite_mask.any():
            matrices_by_dim[dim] = row_indices[finite_mask], vectors[finite_mask]
    return matrices_by_dim


def _top_k_mask(scores: np.ndarray, k: int, slack: float = 0.0) -> np.ndarray:
    """Return a mask of the scores at or above their row's k-th highest, with a tolerance of ``slack``."""
    kth = max(scores.shape[1] - k, 0)
    return scores >= np.partition(scores, kth, axis=1)[:, [kth]] - slack


def _sequential_dot_products(
    left: np.ndarray, right: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute the row-wise dot products of ``left[left_idx]`` and ``right[right_idx]``, summing in element order."""
    total = np.zeros(len(left_idx))
    for left_column, right_column in zip(left.T, right.T):
        total += left_column[left_idx] * right_column[right_idx]
    return total


def dense_scores(questions: pa.Table, chunks: pa.Table, k: int) -> Iterator[Hits]:
    """Compute cosine similarities between embeddings of the same dimension.

    A matrix multiplication selects the candidates. Its floating-point rounding depends on row position, so
    candidates are rescored with a fixed summation order to give equal vectors identical scores in every task.
    """
    chunks_by_dim = matrices(chunks)
    for dim, (question_rows, question_matrix) in matrices(questions).items():
        if dim not in chunks_by_dim:
            continue
        chunk_rows, chunk_matrix = chunks_by_dim[dim]
        norms = np.outer(
            np.linalg.norm(question_matrix, axis=1),
            np.linalg.norm(chunk_matrix, axis=1),
        )
        candidate_mask = _top_k_mask(
            question_matrix @ chunk_matrix.T / (norms + NORM_EPSILON), k, slack=1e-12
        )
        candidate_mask[~question_matrix.any(axis=1), k:] = False
        i, j = np.nonzero(candidate_mask)
        candidate_norms = np.sqrt(
            _sequential_dot_products(question_matrix, question_matrix, i, i)
        ) * np.sqrt(_sequential_dot_products(chunk_matrix, chunk_matrix, j, j))
        yield question_rows[i], chunk_rows[j], _sequential_dot_products(
            question_matrix, chunk_matrix, i, j
        ) / (candidate_norms + NORM_EPSILON)


def _count_terms(
    rows: pa.Table,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary, the sparse term counts as (row, term, count) arrays, and each row's L2 norm."""
    encoded = pc.list_flatten(rows["vector"]).combine_chunks().dictionary_encode()
    vocabulary_size = max(len(encoded.dictionary), 1)
    parent_indices = pc.list_parent_indices(rows["vector"]).to_numpy()
    flat_indices, counts = np.unique(
        parent_indices * vocabulary_size + encoded.indices.to_numpy(),
        return_counts=True,
    )
    row_indices, term_ids = np.divmod(flat_indices, vocabulary_size)
    return (
        encoded.dictionary,
        row_indices,
        term_ids,
        counts,
        np.sqrt(np.bincount(row_indices, counts**2.0, len(rows))),
    )


def lexical_scores(questions: pa.Table, chunks: pa.Table, k: int) -> Iterator[Hits]:
    """Compute cosine similarities of term counts, rounded to six decimal places, for pairs that share a term."""
    vocabulary, question_rows, question_term_ids, question_counts, question_norms = (
        _count_terms(questions)
    )
    chunk_vocabulary, chunk_rows, local_term_ids, chunk_counts, chunk_norms = (
        _count_terms(chunks)
    )
    chunk_term_ids = (
        pc.index_in(chunk_vocabulary, vocabulary)
        .fill_null(-1)
        .to_numpy()[local_term_ids]
    )

    def to_dense_block(
        num_rows: int,
        row_indices: np.ndarray,
        term_ids: np.ndarray,
        counts: np.ndarray,
        start: int,
    ) -> np.ndarray:
        dense = np.zeros((num_rows, min(_TERM_BATCH_SIZE, len(vocabulary) - start)))
        in_batch = (term_ids >= start) & (term_ids < start + _TERM_BATCH_SIZE)
        dense[row_indices[in_batch], term_ids[in_batch] - start] = counts[in_batch]
        return dense

    dot_products = np.zeros((len(questions), len(chunks)))
    for start in range(0, len(vocabulary), _TERM_BATCH_SIZE):
        question_matrix = to_dense_block(
            len(questions), question_rows, question_term_ids, question_counts, start
        )
        dot_products += (
            question_matrix
            @ to_dense_block(
                len(chunks), chunk_rows, chunk_term_ids, chunk_counts, start
            ).T
        )
    scores = (
        np.floor(
            dot_products / (np.outer(question_norms, chunk_norms) + NORM_EPSILON) * 1e6
            + 0.5
        )
        / 1e6
    )
    i, j = np.nonzero(
        _top_k_mask(np.where(dot_products > 0, scores, -1.0), k) & (dot_products > 0)
    )
    yield i, j, scores[i, j]


def find_top_k_hits(
    questions: pa.Table, chunk_blocks: Iterable[pa.Table], scorer: Scorer, k: int
) -> pa.Table:
    """Return each question's top ``k`` hits over a stream of chunk blocks, breaking score ties by lowest chunk id."""
    hit_tables = [
        pa.table(
            {
                "question_id": np.zeros(0, np.int64),
                "chunk_id": np.zeros(0, np.int64),
                "score": np.zeros(0),
            }
        )
    ]
    for block in chunk_blocks:
        for chunk_offset in range(0, len(block), _CHUNK_BATCH_SIZE):
            chunk_batch = block.slice(chunk_offset, _CHUNK_BATCH_SIZE).sort_by("id")
            for question_offset in range(0, len(questions), _QUESTION_BATCH_SIZE):
                question_batch = questions.slice(question_offset, _QUESTION_BATCH_SIZE)
                for i, j, scores in scorer(question_batch, chunk_batch, k):
                    hits = pa.table(
                        [
                            question_batch["id"].take(i),
                            chunk_batch["id"].take(j),
                            scores,
                        ],
                        schema=hit_tables[0].schema,
                    )
                    hit_tables.append(_keep_top_k(hits, k))
            hit_tables = [_keep_top_k(pa.concat_tables(hit_tables), k)]
    return hit_tables[0]


def _keep_top_k(hits: pa.Table, k: int) -> pa.Table:
    sorted_hits = hits.sort_by(
        [
            ("question_id", "ascending"),
            ("score", "descending"),
            ("chunk_id", "ascending"),
        ]
    )
    question_ids = sorted_hits["question_id"].to_numpy()
    return sorted_hits.filter(
        np.arange(len(question_ids)) - np.searchsorted(question_ids, question_ids) < k
    )
