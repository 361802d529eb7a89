"""Compaction of the small fragments produced by frequent appends."""

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

from cardscope.storage.folders import Folder
from cardscope.storage.store import Store, partition_of

SMALL_FRAGMENT_BYTES = 32 * 1024**2
_SIZE_REQUESTS = 16


def compact(
    store: Store, min_pieces: int = 8, threshold_bytes: int = SMALL_FRAGMENT_BYTES
) -> None:
    """Compact the small fragments in every partition that has at least `min_pieces` of them.

    The data is unchanged. Large fragments are not rewritten, so the cost scales with recent appends
    rather than table size.
    """
    for name in store.table_names:
        table = store.table(name)
        folder = Folder(store.spark, f"{store.path}/{name}")
        small_fragments = defaultdict(list)
        with ThreadPoolExecutor(_SIZE_REQUESTS) as pool:
            for fragment, size in zip(
                table.pieces, pool.map(folder.size_of, table.pieces), strict=True
            ):
                if size < threshold_bytes:
                    small_fragments[partition_of(fragment)].append(fragment)
        compaction_groups = [
            fragments
            for fragments in small_fragments.values()
            if len(fragments) >= min_pieces
        ]
        if not compaction_groups:
            continue
        to_compact = table.with_pieces(
            fragment for fragments in compaction_groups for fragment in fragments
        )
        with store.update() as update:
            if to_compact.partitions:
                update.replace(
                    to_compact,
                    to_compact.read_with_partition("_stored_in"),
                    "_stored_in",
                )
            else:
                update.replace(to_compact, to_compact.read().hint("rebalance"))
