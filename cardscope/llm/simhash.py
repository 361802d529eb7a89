"""SimHash fingerprints and their multi-index Hamming keys as Spark SQL expressions.

A fingerprint has 63 bits, each set by majority vote over that bit of the feature hashes. Vote counts
are packed into 21-bit lanes, three per long, so 21 ordinary sums hold all the counts, and the counts
for a window are the difference of two running sums.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql.functions import array, shiftleft, shiftright, shiftrightunsigned

BITS = 63
COUNTERS = _LANE_BITS = 21
MAX_FEATURES = 1 << (_LANE_BITS - 1)
_ONE_PER_LANE = 1 | 1 << _LANE_BITS | 1 << 2 * _LANE_BITS


def counter_increments(feature_hash: Column | str) -> list[Column]:
    """Return one feature's increment for each packed counter."""
    return [
        shiftrightunsigned(feature_hash, counter).bitwiseAND(_ONE_PER_LANE)
        for counter in range(COUNTERS)
    ]


def fingerprint(counters: Sequence[Column], num_features: Column) -> Column:
    """Build the SimHash fingerprint from the bits that are set in more than half of the feature hashes."""
    # Adding this offset sets a lane's top bit if and only if its count is a majority.
    offset = (MAX_FEATURES - 1 - shiftright(num_features, 1)) * _ONE_PER_LANE
    majority_bits = [
        shiftright(counter + offset, _LANE_BITS - 1).bitwiseAND(_ONE_PER_LANE)
        for counter in counters
    ]
    return reduce(
        lambda acc, bits: acc.bitwiseOR(bits),
        map(shiftleft, majority_bits, range(COUNTERS)),
    )


def block_keys(simhash: Column | str, namespace: Column, num_blocks: int) -> Column:
    """Return one join key per bit block of a fingerprint. Keys in different namespaces never collide."""
    keys = [
        shiftleft(namespace.cast("long") * BITS + block_index, _LANE_BITS)
        + shiftright(simhash, bit_range.start).bitwiseAND((1 << len(bit_range)) - 1)
        for block_index, bit_range in enumerate(_block_bit_ranges(num_blocks))
    ]
    return array(*keys)


def block_probe_masks(radius: int, num_blocks: int) -> list[tuple[int, int]]:
    """Return (block index, mask) for every mask that flips up to `radius // num_blocks` bits of a block.

    Two fingerprints within the Hamming radius differ by at most that many bits in at least one block
    (Norouzi, Punjani and Fleet, CVPR 2012), so indexing keys under all masks gives no false negatives.
    """
    return [
        (block_index, sum(1 << bit for bit in flipped_bits))
        for block_index, bit_range in enumerate(_block_bit_ranges(num_blocks))
        for num_flips in range(radius // num_blocks + 1)
        for flipped_bits in combinations(range(len(bit_range)), num_flips)
    ]


def _block_bit_ranges(num_blocks: int) -> list[range]:
    if not BITS // _LANE_BITS <= num_blocks <= BITS:
        raise ValueError(f"need {BITS // _LANE_BITS} to {BITS} blocks")
    return [
        range(i * BITS // num_blocks, (i + 1) * BITS // num_blocks)
        for i in range(num_blocks)
    ]
