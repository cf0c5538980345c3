"""Near-duplicate clustering within a tile: a bounded group of documents processed in one task."""

from dataclasses import dataclass
from fractions import Fraction
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from tempoboard.llm import arrays
from tempoboard.llm.minhash import MinHash

Counts = TypeVar("Counts", Column, np.ndarray)


@dataclass(frozen=True)
class TileLinker:
    """Links documents with signature distance <= ``radius`` and Jaccard index >= ``similarity``."""

    minhash: MinHash
    radius: int
    similarity: Fraction

    def reaches(self, intersection_size: Counts, union_size: Counts) -> Counts:
        """Check whether the Jaccard similarity meets the threshold, using integer arithmetic."""
        return (
            intersection_size * self.similarity.denominator
            >= union_size * self.similarity.numerator
        )

    def link(self, rows: pa.Table) -> pa.Table:
        """Map each linked ``id`` to its ``root``, the minimum ID in its connected component.

        ``rows`` has the columns ``id``, ``signature`` and ``shingles``.
        """
        ids = rows["id"].to_numpy()
        components = self._components(rows)
        roots = np.full(len(ids), ids.max())
        np.minimum.at(roots, components, ids)
        is_linked = np.bincount(components)[components] > 1
        return pa.table({"id": ids[is_linked], "root": roots[components[is_linked]]})

    def _components(self, rows: pa.Table) -> np.ndarray:
        """Label the connected components of one tile.

        The document closest to the majority set is processed first. Other members of its component
        are skipped, since their edges to outside documents are found from the other endpoint.
        """
        signatures = (
            pc.list_flatten(rows["signature"])
            .to_numpy()
            .reshape(len(rows), -1)
            .T.copy()
        )
        index = _ShingleSetIndex(rows["shingles"])
        labels = np.arange(len(rows))
        order = index.most_typical_first()
        for doc_idx in order:
            if doc_idx != order[0] and labels[doc_idx] == labels[order[0]]:
                continue
            within_radius = self.minhash.distances(signatures, doc_idx) <= self.radius
            candidates = np.flatnonzero(within_radius & (labels != labels[doc_idx]))
            if len(candidates):
                overlap = index.intersections(doc_idx)[candidates]
                is_match = self.reaches(
                    overlap, index.sizes[doc_idx] + index.sizes[candidates] - overlap
                )
                labels[np.isin(labels, labels[candidates[is_match]])] = labels[doc_idx]
        return labels


class _ShingleSetIndex:
    """Inverted index over a tile's full shingle sets, stored as differences from the majority set.

    The majority (core) set holds the shingles that occur in more than half of the documents.
    Near-duplicates differ from it in few shingles, so the cost of intersecting one set with all
    the others scales with the number of differences they share.
    """

    def __init__(self, shingles: pa.ChunkedArray):
        self.sizes = pc.list_value_length(shingles).to_numpy().astype(np.int64)
        values = pc.list_flatten(shingles).to_numpy()
        doc_indices = arrays.parent_indices(self.sizes)
        _, shingle_ids, doc_freq = np.unique(
            values, return_inverse=True, return_counts=True
        )
        is_core = 2 * doc_freq > len(self.sizes)
        core_ids = np.flatnonzero(is_core)
        in_core = is_core[shingle_ids]
        is_missing = np.ones((len(self.sizes), len(core_ids)), bool)
        is_missing[
            doc_indices[in_core], core_ids.searchsorted(shingle_ids[in_core])
        ] = False
        self._core_size = len(core_ids)
        self._lacking = is_missing.sum(1)

        missing_doc_indices, missing_core_indices = np.nonzero(is_missing)
        doc_indices = np.append(doc_indices[~in_core], missing_doc_indices)
        shingle_ids = np.append(shingle_ids[~in_core], core_ids[missing_core_indices])
        self._differences = shingle_ids[np.argsort(doc_indices, kind="stable")]
        self._by_owner = arrays.lengths_to_offsets(
            np.bincount(doc_indices, minlength=len(self.sizes))
        )
        self._owners = doc_indices[np.argsort(shingle_ids)]
        self._by_shingle = arrays.lengths_to_offsets(np.bincount(shingle_ids))

    def most_typical_first(self) -> np.ndarray:
        return np.argsort(np.diff(self._by_owner))

    def intersections(self, doc_idx: int) -> np.ndarray:
        """Return the exact intersection size of this document's set with every set in the tile."""
        differences = self._differences[
            self._by_owner[doc_idx] : self._by_owner[doc_idx + 1]
        ]
        starts = self._by_shingle[differences]
        postings = self._owners[
            arrays.concat_ranges(starts, self._by_shingle[differences + 1] - starts)
        ]
        shared_differences = np.bincount(postings, minlength=len(self.sizes))
        return (
            self._core_size
            - self._lacking[doc_idx]
            - self._lacking
            + shared_differences
        )
