"""Bags of word shingles and their BagMinHash signatures (Ertl, 2018), for one batch of texts.

Each shingle seeds a Poisson process over time and weight, and each point maps to one signature
slot. A bag accepts the points below its weight for that shingle and keeps the earliest one per
slot. The probability that two bags match in a slot is then exactly their weighted Jaccard
similarity: the sum of the minimum weights divided by the sum of the maximum weights.

Weights are integer counts. The weight axis is split into the tiers 1, 2, 3-4, 5-8 and so on, each
with its own process, and a point's level within its tier is chosen by one random bit per bisection.
A weight of a million thus needs 21 processes, and each stops as soon as it can't improve any slot.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm import arrays
from tillhouse.llm.characters import SPACE, classify_bytes, words


def build_shingle_bags(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted word shingle hashes, including duplicates, and the row offsets.

    Texts are lowercased and split on whitespace. A text with fewer than ``shingle_size`` words
    yields one shingle, or none if it has no words.
    """
    data, text_offsets = arrays.unpack_binary(pc.utf8_lower(texts))
    starts, ends, word_offsets = words(classify_bytes(data) != SPACE, text_offsets)
    word_counts = np.diff(word_offsets)
    padding = shingle_size - 1
    row_starts = word_offsets[:-1] + padding * np.arange(len(word_counts))
    padded = np.zeros(len(starts) + padding * (len(word_counts) + 1), np.uint64)
    padded[arrays.expand_ranges(row_starts, word_counts)] = arrays.hash_ranges(
        data, starts, ends
    )
    hashes = np.zeros(len(padded) - padding, np.uint64)
    for shift in range(shingle_size):
        hashes *= arrays.GOLDEN_RATIO_64
        hashes += padded[shift : shift + len(hashes)]

    sizes = np.maximum(word_counts - padding, word_counts > 0)
    shingles = hashes[arrays.expand_ranges(row_starts, sizes)]
    offsets = arrays.lengths_to_offsets(sizes)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    return shingles, offsets


def numbered(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Add each shingle's occurrence index to its hash, so set overlap equals multiset overlap."""
    weights = np.diff(arrays.find_run_offsets(shingles, within=offsets))
    return shingles.view(np.int64) + arrays.expand_ranges(0, weights)


def compute_signatures(
    shingles: np.ndarray, offsets: np.ndarray, num_slots: int
) -> np.ndarray:
    """Return each bag's signature: the hash of the earliest point per slot, or 0 if it is empty."""
    runs = arrays.find_run_offsets(shingles, within=offsets)
    num_bags = len(offsets) - 1
    elements, weights, bag_ids = (
        shingles[runs[:-1]],
        np.diff(runs),
        arrays.offsets_to_row_indices(offsets)[runs[:-1]],
    )
    min_times = np.full(num_bags * num_slots, np.inf)
    signatures = np.zeros(num_bags * num_slots, np.uint64)

    def advance_tier(
        tier: int, seeds, bag_ids, levels, last_times, steps: np.ndarray
    ) -> tuple:
        """Draw a tier's next points, update the signatures and return the tier's new state."""
        rate = max(1 << tier >> 1, 1)
        points = arrays.mix64(seeds + steps[:, None] * arrays.GOLDEN_RATIO_64)
        interarrival_times = np.log(
            ((points >> 12).view(np.int64) + 0.5) * 2.0**-52
        ) * (-1 / rate)
        times = interarrival_times.cumsum(axis=0) + last_times
        hashes = arrays.mix64(points)
        slots = (((hashes >> 32) * num_slots) >> 32).view(
            np.int64
        ) + bag_ids * num_slots
        if rate > 1:
            accepted_times = np.where(
                (hashes & (rate - 1)).view(np.int64) < levels, times, np.inf
            )
        else:
            accepted_times = times
        slots = slots.ravel()
        accepted_times = accepted_times.ravel()
        np.minimum.at(min_times, slots, accepted_times)
        min_indices = np.flatnonzero(accepted_times == min_times[slots])
        signatures[slots[min_indices]] = hashes.ravel()[min_indices]
        return tier, seeds, bag_ids, levels, times[-1]

    tiers = []
    while len(elements):
        lower_bound = 1 << len(tiers) >> 1
        seeds = arrays.mix64(elements + np.uint64(len(tiers)))
        tiers.append(
            (len(tiers), seeds, bag_ids, weights - lower_bound, np.zeros(len(seeds)))
        )
        above_tier = np.flatnonzero(weights > max(2 * lower_bound, 1))
        elements, weights, bag_ids = (
            elements[above_tier],
            weights[above_tier],
            bag_ids[above_tier],
        )

    next_step = 1
    while tiers:
        steps = np.arange(next_step, 2 * next_step, dtype=np.uint64)
        advanced_tiers, tiers = [advance_tier(*tier, steps) for tier in tiers], []
        stop_times = min_times.reshape(-1, num_slots).max(axis=1)
        for tier, seeds, bag_ids, levels, last_times in advanced_tiers:
            if len(live := np.flatnonzero(last_times < stop_times[bag_ids])):
                tiers.append(
                    (tier, seeds[live], bag_ids[live], levels[live], last_times[live])
                )
        next_step *= 2
    return signatures.reshape(-1, num_slots)


def hash_bands(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each signature's LSH bands. A point determines its slot, so bands never collide."""
    return signatures.reshape(len(signatures), num_bands, -1).sum(axis=2).view(np.int64)
