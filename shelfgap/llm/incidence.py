"""Per-task kernels for the Jaccard join: build incidence matrix rows and multiply row blocks."""

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shelfgap.llm.words import (
    Words,
    combine_hashes,
    lists,
    sizes_to_offsets,
    chunk_slices,
    concat_ranges,
    sorted_distinct,
    text_chunk_slices,
)

# Columns present in more than this fraction of a tile's rows are cheaper to multiply in dense form.
DENSITY_THRESHOLD = 1 / 24
# Maximum number of cells in any temporary array during multiplication.
WORK_CELLS = 1 << 21


def hash_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text."""
    words = Words.of(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    shingles = words.grams(word_hashes, range(width))
    for text_idx in np.flatnonzero((words.counts > 0) & (words.counts < width)):
        shingles[text_idx] = combine_hashes(
            word_hashes[words.offsets[text_idx] : words.offsets[text_idx + 1], None],
            seed=width,
        )
    return [sorted_distinct(text_shingles) for text_shingles in shingles]


def build_matrix_rows(docs: pa.RecordBatch, width: int) -> Iterator[pa.RecordBatch]:
    """Yield the `shingles`, shingle count (`size`) and 128-bit set fingerprint for each row of `docs(doc_id, text)`.

    The fingerprint is split into two 64-bit columns, `owner` and `check`.
    """
    for chunk in text_chunk_slices(docs["text"]):
        shingle_sets = hash_shingles(docs["text"][chunk], width)
        sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
        fingerprint_halves = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, shingle_sets)), np.int64
        )
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"][chunk],
                "owner": fingerprint_halves[0::2],
                "check": fingerprint_halves[1::2],
                "size": sizes,
                "shingles": lists(
                    sizes_to_offsets(sizes), np.concatenate(shingle_sets).view(np.int64)
                ),
            }
        )


def build_column_blocks(
    batches: Iterable[pa.RecordBatch], block_count: int
) -> Iterator[pa.RecordBatch]:
    """Partition a task's matrix rows into column blocks.

    Each block stores its columns as 32-bit keys: first those exclusive to each of its `owners`, with run lengths in
    `counts`, then those shared by several rows. Once a task emits a column as shared it never emits it again, so very
    common shingles do not skew block sizes. Key collisions can only make exclusive columns appear shared.
    """
    shared_columns = np.zeros(0, np.uint64)
    for batch in batches:
        shingles = _flatten_to_numpy(batch["shingles"]).view(np.uint64)
        order = np.argsort(shingles)
        starts, frequencies = _find_runs(shingles[order])
        columns = shingles[order[starts]]
        owner_indices = pc.list_parent_indices(batch["shingles"]).to_numpy()[
            order[starts]
        ]
        is_new = np.searchsorted(shared_columns, columns, "left") == np.searchsorted(
            shared_columns, columns, "right"
        )
        shared_columns = np.sort(
            np.concatenate([shared_columns, columns[is_new & (frequencies > 1)]]),
            kind="stable",
        )
        owner_indices[frequencies > 1] = len(batch)
        yield _pack_columns(
            columns[is_new],
            owner_indices[is_new],
            batch["owner"].to_numpy(),
            block_count,
        )


def _pack_columns(
    columns: np.ndarray, owner_indices: np.ndarray, owners: np.ndarray, block_count: int
) -> pa.RecordBatch:
    """Group sorted `columns` by block and owner. An owner index of `len(owners)` marks a shared column."""
    block_ids = (
        (columns >> np.uint64(32)) * np.uint64(block_count) >> np.uint64(32)
    ).astype(np.int64)
    group_keys = block_ids * (len(owners) + 1) + owner_indices
    order = np.argsort(group_keys)
    (block_starts, block_sizes), (group_starts, group_sizes) = _find_runs(
        block_ids
    ), _find_runs(group_keys[order])
    owner_indices = owner_indices[order[group_starts]]
    is_exclusive = owner_indices < len(owners)
    owner_offsets = np.searchsorted(
        group_starts[is_exclusive], sizes_to_offsets(block_sizes)
    )
    return pa.record_batch(
        {
            "block": block_ids[block_starts],
            "keys": lists(
                sizes_to_offsets(block_sizes), columns[order].astype(np.int32)
            ),
            "owners": lists(owner_offsets, owners[owner_indices[is_exclusive]]),
            "counts": lists(owner_offsets, group_sizes[is_exclusive].astype(np.int32)),
        }
    )


def count_exclusive_columns(block: pa.Table, block_count: int) -> pa.Table:
    """Count each owner's exclusive columns in a column block, returning `owners` and `counts` grouped by row block."""
    keys, owners, counts = (
        _flatten_to_numpy(block[name]) for name in ("keys", "owners", "counts")
    )
    order = np.argsort(keys)
    is_exclusive = np.zeros(len(keys), bool)
    key_starts, frequencies = _find_runs(keys[order])
    is_exclusive[order[key_starts[frequencies == 1]]] = True
    key_counts, owner_counts = (
        pc.list_value_length(block[name]).to_numpy() for name in ("keys", "owners")
    )
    shared_offsets = (
        sizes_to_offsets(key_counts)
        - sizes_to_offsets(counts)[sizes_to_offsets(owner_counts)]
    )
    group_starts = sizes_to_offsets(counts)[:-1] + np.repeat(
        shared_offsets[:-1], owner_counts
    )
    exclusive_counts = np.diff(
        sizes_to_offsets(is_exclusive)[[group_starts, group_starts + counts]], axis=0
    )[0].astype(np.int32)
    order = np.argsort(owners % block_count)
    group_starts, group_sizes = _find_runs(owners[order] % block_count)
    list_columns = {
        "owners": lists(sizes_to_offsets(group_sizes), owners[order]),
        "counts": lists(sizes_to_offsets(group_sizes), exclusive_counts[order]),
    }
    return pa.table(
        {"block": owners[order[group_starts]] % block_count, **list_columns}
    )


def totals(block: pa.Table) -> pa.Table:
    """Sum the exclusive column counts (`private`) of each `owner` in a row block across all column blocks."""
    counts = pa.table(
        {
            "owner": _flatten_to_numpy(block["owners"]),
            "count": _flatten_to_numpy(block["counts"]),
        }
    )
    sums = counts.group_by("owner", use_threads=False).aggregate([("count", "sum")])
    return sums.rename_columns({"count_sum": "private"})


def compute_tile_edges(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Find matching rows by multiplying a tile's two row blocks, or a diagonal tile's single block by itself.

    Each matched row is returned once, with its matching document count (`links`) and the minimum row id in its
    connected component within the tile (`root`).
    """
    tile = tile.sort_by([("is_right", "ascending"), ("row", "ascending")])
    row_ids, sizes, doc_counts = (
        tile[name].to_numpy() for name in ("row", "size", "copies")
    )
    left_count = len(row_ids) - int(tile["is_right"].to_numpy().sum())
    right_start = 0 if tile["left"][0] == tile["right"][0] else left_count
    overlap = overlap_counts(
        _flatten_to_numpy(tile["shingles"]), sizes, left_count, right_start
    )
    union = sizes[:left_count, None] + sizes[right_start:] - overlap
    left, right = np.nonzero(
        overlap * threshold.denominator >= union * threshold.numerator
    )
    right += right_start
    left, right = left[left < right], right[left < right]
    match_counts = np.bincount(left, doc_counts[right], len(row_ids)) + np.bincount(
        right, doc_counts[left], len(row_ids)
    )
    edges = {
        "row": row_ids,
        "links": match_counts.astype(np.int64),
        "root": _find_component_roots(row_ids, left, right),
    }
    return pa.table(edges).filter(match_counts > 0)


def overlap_counts(
    shingles: np.ndarray, sizes: np.ndarray, left_count: int, right_start: int
) -> np.ndarray:
    """Compute pairwise overlaps as `A[:left_count] @ A[right_start:].T`, where A is the sparse incidence matrix."""
    order = np.argsort(shingles)
    row_indices = np.repeat(np.arange(len(sizes)), sizes)[order]
    _, frequencies = _find_runs(shingles[order])
    is_dense = frequencies > max(1, DENSITY_THRESHOLD * len(sizes))
    overlap = np.zeros((left_count, len(sizes) - right_start), np.int64)
    for column_mask, accumulate in (
        (is_dense, _add_dense_overlaps),
        (~is_dense, _add_sparse_overlaps),
    ):
        rows = row_indices[np.repeat(column_mask, frequencies)]
        columns = np.repeat(np.arange(column_mask.sum()), frequencies[column_mask])
        is_left = rows < left_count
        is_right = rows >= right_start
        accumulate(
            overlap,
            (rows[is_left], columns[is_left]),
            (rows[is_right] - right_start, columns[is_right]),
            column_mask.sum(),
        )
    return overlap


def _add_sparse_overlaps(
    overlap: np.ndarray, left: tuple, right: tuple, column_count: int
) -> None:
    """Increment `overlap` for each left/right entry pair in the same column. Each side is (rows, sorted columns)."""
    (left_rows, left_columns), (right_rows, right_columns) = left, right
    right_counts = np.bincount(right_columns, minlength=column_count)
    starts = sizes_to_offsets(right_counts)[left_columns]
    pair_counts = right_counts[left_columns]
    for chunk in chunk_slices(pair_counts, WORK_CELLS):
        flat_indices = np.repeat(
            left_rows[chunk] * overlap.shape[1], pair_counts[chunk]
        )
        flat_indices += right_rows[concat_ranges(starts[chunk], pair_counts[chunk])]
        overlap += np.bincount(flat_indices, minlength=overlap.size).reshape(
            overlap.shape
        )


def _add_dense_overlaps(
    overlap: np.ndarray, left: tuple, right: tuple, column_count: int
) -> None:
    """Accumulate `overlap` using dense products over column panels narrow enough to stay exact in float32."""
    panel_width = max(1, WORK_CELLS // max(overlap.shape))
    for start in range(0, column_count, panel_width):
        panels = [
            np.zeros((height, min(panel_width, column_count - start)), np.float32)
            for height in overlap.shape
        ]
        for panel, (rows, columns) in zip(panels, (left, right)):
            entry_slice = slice(*np.searchsorted(columns, [start, start + panel_width]))
            panel[rows[entry_slice], columns[entry_slice] - start] = 1
        overlap += (panels[0] @ panels[1].T).astype(np.int64)


def _find_component_roots(
    rows: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum row id in each row's connected component. Edge endpoints `left` and `right` index `rows`."""
    roots = np.arange(len(rows))
    while (is_unmerged := roots[left] != roots[right]).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    min_row_ids = rows.copy()
    np.minimum.at(min_row_ids, roots, rows)
    return min_row_ids[roots]


def _flatten_to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(column).to_numpy()


def _find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(values))
