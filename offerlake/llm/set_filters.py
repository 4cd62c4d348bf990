"""Candidate filters for an exact set-similarity join. None of them produces false negatives.

With tokens globally ordered by ascending frequency, two sets that meet the Jaccard threshold

- have sizes within that ratio (length filter);
- share a token in their prefixes (prefix filter);
- have enough tokens remaining from their first shared token (positional filter; Xiao, Wang, Lin and
  Yu, 2008);
- have XOR bitmaps with a small Hamming distance (bitmap filter; Sandes, Teodoro and Melo, 2020).

Larger sets need wider bitmaps. Pairs are therefore joined in bands, by the size of the larger set.
"""

from dataclasses import dataclass

import numpy as np

from offerlake.llm.arrays import bounded_slices, offsets_of, concat_ranges, run_starts

NUM_BANDS = 7
# Bit flags for an entry's role. A partial probe is compared with only some entries for its token.
PROBE, INDEXED, PARTIAL = 1, 2, 4

_TOLERANCE = 1e-9
_WORDS_PER_BATCH = 1 << 17


def entry_dtype(band: int) -> np.dtype:
    """Return the dtype for one prefix token of a set. ``reach`` is its maximum match size."""
    return np.dtype(
        [
            ("doc_id", "<i8"),
            ("line_no", "<i4"),
            ("size", "<i4"),
            ("bitmap", "<u8", (1 << band,)),
            ("token", "<u4"),
            ("reach", "<i4"),
            ("role", "u1"),
        ]
    )


@dataclass(frozen=True)
class JaccardFilters:
    """Candidate filters for a Jaccard ``threshold`` in the range (0, 1]."""

    threshold: float

    def least_partner(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum size of a matching set for each set size."""
        return np.ceil(self.threshold * sizes - _TOLERANCE).astype(np.int64)

    def prefix_sizes(self, sizes: np.ndarray) -> np.ndarray:
        """Return the prefix length that guarantees a shared token with every match."""
        return sizes - self.least_partner(sizes) + 1

    def reach(self, sizes: np.ndarray, positions: np.ndarray | int) -> np.ndarray:
        """Return the maximum match size, given the position of the first shared token."""
        max_sizes = (sizes - positions) * (1 + 1 / self.threshold) - sizes
        return np.floor(max_sizes + _TOLERANCE).astype(np.int64)

    def band(self, sizes: np.ndarray) -> np.ndarray:
        """Return the narrowest band that separates unrelated sets from matches by five sigma."""
        bit_widths = 64 << np.arange(NUM_BANDS - 1)
        return np.searchsorted(
            bit_widths / 2 - 2.5 * np.sqrt(bit_widths), self._most_different(2 * sizes)
        )

    def bitmaps(
        self, hashes: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each set's bitmap, sized for its largest match, as 64-bit words with offsets."""
        bit_widths = 64 << self.band(self.reach(sizes, 0))
        bit_offsets = offsets_of(bit_widths)
        bit_indices = hashes.view(np.int64) & np.repeat(bit_widths - 1, sizes)
        bit_indices += np.repeat(bit_offsets[:-1], sizes)
        parity = (
            np.bincount(bit_indices, minlength=bit_offsets[-1]).astype(np.uint8) & 1
        )
        return np.packbits(parity, bitorder="little").view("<u8"), bit_offsets // 64

    def candidates(
        self, entries: np.ndarray, max_candidates: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pair probes with earlier indexed entries that share their token and pass all filters.

        Each probe keeps at most ``max_candidates``, preferring the closest scanned so far, and then
        stops early. Returns the probe and candidate sides of the pairs, and the probes that may
        have more candidates.
        """
        keys = entries["token"].astype(np.int64) << 31 | entries["size"]
        order = np.argsort(keys)
        entries, keys = entries.take(order), keys[order]
        columns = {name: entries[name].copy() for name in entries.dtype.names}
        indexed = np.flatnonzero(columns["role"] & INDEXED)
        token_keys = keys - columns["size"]
        cursors = np.searchsorted(
            keys[indexed], token_keys + self.least_partner(columns["size"])
        )
        ends = np.searchsorted(keys[indexed], token_keys + columns["reach"], "right")

        num_found = np.zeros(len(entries), np.int64)
        pairs = [np.empty((2, 0), np.int64)]
        active = np.flatnonzero(columns["role"] & PROBE)
        step = 64
        batch_size = _WORDS_PER_BATCH // columns["bitmap"].shape[1]
        while len(
            active := active[
                (cursors[active] < ends[active]) & (num_found[active] <= max_candidates)
            ]
        ):
            counts = np.minimum(ends[active] - cursors[active], step)
            for batch in bounded_slices(counts, batch_size):
                probes = np.repeat(active[batch], counts[batch])
                candidates = indexed[
                    concat_ranges(cursors[active[batch]], counts[batch])
                ]
                new_pairs = self._closest_first(columns, probes, candidates)
                group_starts = run_starts(new_pairs[0])
                matched_probes = new_pairs[0, group_starts]
                new_counts = np.diff(group_starts, append=new_pairs.shape[1])
                pairs.append(
                    new_pairs[
                        :,
                        concat_ranges(num_found[matched_probes], new_counts)
                        < max_candidates,
                    ]
                )
                num_found[matched_probes] += new_counts
            cursors[active] += counts
            step *= 2
        probes, candidates = np.concatenate(pairs, axis=1)
        incomplete_probes = np.flatnonzero(
            (num_found > max_candidates) | (columns["role"] & PARTIAL > 0)
        )
        return (
            entries.take(probes),
            entries.take(candidates),
            entries.take(incomplete_probes),
        )

    def _closest_first(
        self, columns: dict[str, np.ndarray], probes: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Apply the remaining filters and sort the pairs by probe, then by Hamming distance."""
        doc_ids = columns["doc_id"]
        line_nos = columns["line_no"]
        sizes = columns["size"]
        mask = (columns["reach"][candidates] >= sizes[probes]) & (
            doc_ids[candidates] <= doc_ids[probes]
        )
        probes = probes[mask]
        candidates = candidates[mask]
        diff_bits = columns["bitmap"].take(probes, axis=0) ^ columns["bitmap"].take(
            candidates, axis=0
        )
        distances = np.bitwise_count(diff_bits).sum(axis=1)
        mask = distances <= self._most_different(sizes[probes] + sizes[candidates])
        probes = probes[mask]
        candidates = candidates[mask]
        distances = distances[mask]
        is_earlier = (doc_ids[candidates] < doc_ids[probes]) | (
            line_nos[candidates] < line_nos[probes]
        )
        order = np.lexsort((distances, probes))
        return np.stack([probes, candidates])[:, order[is_earlier[order]]]

    def _most_different(self, summed_sizes: np.ndarray) -> np.ndarray:
        """Return the maximum size of the symmetric difference of two matching sets."""
        return summed_sizes * (1 - self.threshold) / (1 + self.threshold) + _TOLERANCE
