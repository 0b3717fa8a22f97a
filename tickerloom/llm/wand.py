"""Block-max WAND over one shard's posting lists (Ding and Suel, "Faster top-k document retrieval
using block-max indexes", 2011), with variable-sized blocks (Mallia et al., 2017).

The standard algorithm advances its cursors one document at a time for a single query. This version
vectorizes each step, using each query's current k-th best score as the pruning threshold:

1. Dense lists (long lists shared by many queries) are not scanned. Their maxima bound their score
   contribution in each block of documents, and one matrix product sums these for a query batch.
2. The remaining sparse lists are scanned. A document is a pivot if its partial score plus its
   block's upper bound reaches the threshold. Blocks without pivots are skipped.
3. The dense lists are looked up only for pivots, to compute their full scores.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from tickerloom.llm.arrays import (
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    run_starts,
)

# A block ends after this many documents, or sooner after about this many dense postings. For queries
# with hundreds of terms, the upper bound is tight only if each maximum covers few postings.
BLOCK_DOCS = 1_024
_BLOCK_POSTINGS = 176

# Per-term scores are quantized to this unit. Sums are then exact in any order, so identical
# documents tie across shards and rounding cannot push a score above its upper bound.
SCORE_UNIT = 2.0**-32

# A list is dense if its term matches at least this fraction of all (query, document) pairs. Results
# are exact for any value; a smaller one reads fewer postings and sums more maxima.
_DENSE_LIST_SHARE = 1 / 384

# Limits on the cells in the dense postings table and the (query, document) pairs per batch.
_TABLE_CELLS = 1 << 22
_BATCH_PAIRS = 1 << 20

# Sparse postings gathered per read. A read may exceed this by one query's postings.
_READ_POSTINGS = 1 << 16

_POSTING = np.dtype([("doc", np.int32), ("part", np.float64)])


def _kth_best_score(scores: np.ndarray, k: int) -> float:
    return np.partition(scores, -k)[-k] if len(scores) >= k else 0.0


class TopK:
    """Collector of the top-k results. `threshold` is the minimum score for a new candidate."""

    def __init__(self, k: int, threshold: float = 0.0):
        self.k, self.threshold = k, threshold
        self.ids = np.zeros(0, np.int64)
        self.scores = np.zeros(0)

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        qualifies = scores >= self.threshold
        if qualifies.any():
            ids = np.append(self.ids, ids[qualifies])
            scores = np.append(self.scores, scores[qualifies])
            top_idx = np.lexsort((ids, -scores))[: self.k]
            self.ids, self.scores = ids[top_idx], scores[top_idx]
            if len(top_idx) == self.k:
                self.threshold = self.scores[-1]


class _DensePostings:
    """Dense posting lists as a document-term score `table`, with per-block maxima for each list."""

    def __init__(
        self, n_docs: int, sizes: np.ndarray, docs: np.ndarray, term_scores: np.ndarray
    ):
        self.table = np.zeros((n_docs, len(sizes)))
        list_ids = lengths_to_run_ids(sizes)
        doc_offsets = lengths_to_offsets(np.bincount(docs, minlength=n_docs))[:-1]
        self.table[docs, list_ids] = term_scores
        block_starts = run_starts(
            doc_offsets // _BLOCK_POSTINGS, np.arange(n_docs) // BLOCK_DOCS
        )
        self.block_of = lengths_to_run_ids(np.diff(block_starts, append=n_docs))
        # Inflate the maxima by more than the worst-case rounding error of a float32 sum.
        inflated_scores = term_scores * (
            1 + (len(sizes) + 2) * float(np.finfo(np.float32).eps)
        )
        self.maxima = np.zeros((len(sizes), len(block_starts)), np.float32)
        flat_idx = list_ids * len(block_starts) + self.block_of[docs]
        np.maximum.at(self.maxima.ravel(), flat_idx, inflated_scores.astype(np.float32))


class _PackedPostings:
    """Posting lists packed as one binary value each, so gathering a list is a contiguous copy."""

    def __init__(self, offsets: np.ndarray, docs: np.ndarray, term_scores: np.ndarray):
        postings = np.empty(len(docs), _POSTING)
        postings["doc"], postings["part"] = docs, term_scores
        buffers = [
            None,
            pa.py_buffer(offsets * _POSTING.itemsize),
            pa.py_buffer(postings),
        ]
        self.lists = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)

    def gather(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        postings = np.frombuffer(self.lists.take(terms).buffers()[2], _POSTING)
        return postings["doc"], postings["part"]


class BlockMaxLists:
    """Concatenated posting lists of ascending `docs` and their `impacts`, with per-term `sizes`."""

    def __init__(
        self, ids: np.ndarray, sizes: np.ndarray, docs: np.ndarray, impacts: np.ndarray
    ):
        self.ids = ids
        self.sizes = sizes
        self.docs = docs
        self.impacts = impacts
        self.bounds = lengths_to_offsets(sizes)

    def search(self, terms: np.ndarray, weights: np.ndarray, collector: TopK) -> int:
        """Run `search_all` for a single query, given one weight for each of its `terms`."""
        term_weights = np.bincount(terms, weights, len(self.sizes))
        return self.search_all(
            terms, np.array([0, len(terms)]), term_weights, [collector]
        )

    def search_all(
        self,
        terms: np.ndarray,
        query_offsets: np.ndarray,
        weights: np.ndarray,
        collectors: Sequence[TopK],
    ) -> int:
        """Collect each query's top-k documents and return the number of documents fully scored.

        `query_offsets` splits `terms` into queries. `weights` has one entry per posting list.
        """
        if not len(terms):
            return 0
        n_docs, n_scored = len(self.ids), 0
        term_scores = np.repeat(weights / SCORE_UNIT, self.sizes)
        np.rint(
            np.multiply(term_scores, self.impacts, out=term_scores), out=term_scores
        )
        dense_terms = self._most_shared(terms, len(collectors))
        posting_idx = concat_ranges(self.bounds[dense_terms], self.sizes[dense_terms])
        dense = _DensePostings(
            n_docs,
            self.sizes[dense_terms],
            self.docs[posting_idx],
            term_scores[posting_idx],
        )
        term_to_column = np.full(len(self.sizes), -1, np.int32)
        term_to_column[dense_terms] = np.arange(len(dense_terms))
        packed = _PackedPostings(self.bounds, self.docs, term_scores)

        batch_size = max(1, _BATCH_PAIRS // max(n_docs, len(dense_terms)))
        for start in range(0, len(collectors), batch_size):
            batch = collectors[start : start + batch_size]
            offsets = query_offsets[start : start + batch_size + 1]
            batch_terms = terms[offsets[0] : offsets[-1]]
            query_idx = lengths_to_run_ids(np.diff(offsets))
            columns = term_to_column[batch_terms]
            is_dense = columns >= 0
            term_masks = np.zeros((len(batch), len(dense_terms)), np.float32)
            term_masks[query_idx[is_dense], columns[is_dense]] = 1
            sparse_scores = self._read(
                packed,
                batch_terms[~is_dense],
                np.bincount(query_idx[~is_dense], None, len(batch)),
            )
            for collector, scores, mask, block_max in zip(
                batch, sparse_scores, term_masks, term_masks @ dense.maxima
            ):
                n_scored += self._score_pivots(
                    collector, scores, dense, mask, block_max
                )
        return n_scored

    def _most_shared(self, terms: np.ndarray, n_queries: int) -> np.ndarray:
        """Select the dense lists: those with the highest total scan cost across all queries."""
        cost = np.bincount(terms, minlength=len(self.sizes)) * self.sizes
        candidates = np.flatnonzero(
            cost >= _DENSE_LIST_SHARE * n_queries * len(self.ids)
        )
        return candidates[
            np.argsort(-cost[candidates])[: _TABLE_CELLS // len(self.ids)]
        ]

    def _read(
        self, packed: _PackedPostings, terms: np.ndarray, term_counts: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield each query's partial document scores, summed over its `term_counts` sparse lists."""
        term_offsets = lengths_to_offsets(term_counts)
        posting_offsets = lengths_to_offsets(self.sizes[terms])[term_offsets]
        chunk_starts = run_starts(posting_offsets[:-1] // _READ_POSTINGS).tolist()
        for chunk_start, chunk_end in zip(
            chunk_starts, [*chunk_starts[1:], len(term_counts)]
        ):
            docs, term_scores = packed.gather(
                terms[term_offsets[chunk_start] : term_offsets[chunk_end]]
            )
            offsets = (
                posting_offsets[chunk_start : chunk_end + 1]
                - posting_offsets[chunk_start]
            ).tolist()
            for start, end in zip(offsets, offsets[1:]):
                yield np.bincount(
                    docs[start:end], term_scores[start:end], len(self.ids)
                )

    def _score_pivots(
        self,
        collector: TopK,
        sparse_scores: np.ndarray,
        dense: _DensePostings,
        term_mask: np.ndarray,
        block_max: np.ndarray,
    ) -> int:
        """Fully score the documents whose sparse score plus `block_max` reaches the threshold."""
        upper_bounds = sparse_scores + block_max.take(dense.block_of, mode="clip")
        n_seeds = 0
        threshold = max(collector.threshold / SCORE_UNIT, 1)
        if not collector.threshold and len(upper_bounds) > collector.k:
            # No threshold yet: seed one by scoring the documents with the highest upper bounds.
            n_seeds = min(4 * collector.k, len(upper_bounds))
            seeds = np.argpartition(upper_bounds, -n_seeds)[-n_seeds:]
            threshold = max(
                1,
                _kth_best_score(
                    sparse_scores[seeds] + dense.table[seeds] @ term_mask, collector.k
                ),
            )
        (pivots,) = (upper_bounds >= threshold).nonzero()
        if len(pivots):
            scores = sparse_scores[pivots] + dense.table[pivots] @ term_mask
            qualifies = scores >= threshold
            collector.offer(self.ids[pivots[qualifies]], scores[qualifies] * SCORE_UNIT)
        return n_seeds + len(pivots)
