"""Compute the trie nodes for one page of sorted conversations; see `prefix_trie` for terms."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from visitweave.llm.arrays import lengths_to_offsets, expand_ranges
from visitweave.llm.sparse_table import SparseTable

KEY_BYTES = 16
PAGE_NODES_SCHEMA = pa.schema(
    {
        "page": pa.int64(),
        "node": pa.binary(),
        "parent": pa.binary(),
        "is_open": pa.bool_(),
        "depth": pa.int64(),
        "conv_id": pa.int64(),
        "parent_conv_id": pa.int64(),
        "first_rank": pa.int64(),
        "n_convs": pa.int64(),
        "n_children": pa.int64(),
        "n_leaves": pa.int64(),
        "saved_tokens": pa.int64(),
        "ends": pa.list_(pa.int64()),
    }
)


def compute_page_nodes(page: pa.Table, segment_turns: int) -> pa.Table:
    """Compute partial aggregates for every trie node that this page's segments pass through.

    Every prefix of every segment is a candidate node. Each candidate independently searches the
    LCP table left and right for the range of segments that share it, and the candidate with the
    smallest `conv_id` in that range represents the node. All counts are additive across pages. A
    node `is_open` if another page, or later segments of its conversations, may also contribute.
    """
    page = page.sort_by("rank")
    lcp = page["lcp"].to_numpy()
    lcp_next = page["lcp_next"].to_numpy()
    lengths = pc.list_value_length(page["sizes"]).to_numpy()
    bounds = lengths_to_offsets(lengths + 1)
    row = np.repeat(np.arange(len(page)), lengths + 1)
    depth = np.arange(bounds[-1]) - bounds[row]

    lcp_table = SparseTable(lcp[1:])
    left, right = lcp_table.run_start(row, depth), lcp_table.run_end(row, depth)
    rows_by_id = pc.sort_indices(page["conv_id"]).to_numpy().astype(np.int64)
    min_id_row = rows_by_id[SparseTable(np.argsort(rows_by_id)).minimum(left, right)]

    node_idx = np.flatnonzero(min_id_row == row)
    row, depth, left, right = (
        row[node_idx],
        depth[node_idx],
        left[node_idx],
        right[node_idx],
    )
    is_root = depth == 0
    parent_row = min_id_row[node_idx - 1]
    parent_idx = bounds[parent_row] + depth - 1
    starts_before_page = lcp[left] >= depth
    n_children = np.bincount(
        parent_idx[~is_root & ~starts_before_page], minlength=bounds[-1]
    )[node_idx]

    def range_sum(column: str, start: np.ndarray) -> np.ndarray:
        prefix_sums = lengths_to_offsets(page[column].to_numpy())
        return prefix_sums[right + 1] - prefix_sums[start]

    # A turn counts towards the savings whenever a member shares it with the preceding segment.
    first_shared_row = np.where(starts_before_page, left, left + 1)
    byte_offsets = lengths_to_offsets(pc.list_flatten(page["sizes"]).to_numpy())
    first_turn = bounds[row] - row
    ancestor_bytes = (
        byte_offsets[first_turn + np.maximum(depth - 1, 0)] - byte_offsets[first_turn]
    )
    saved_bytes = range_sum("shared_bytes", first_shared_row) - ancestor_bytes * (
        right + 1 - first_shared_row
    )

    # A later segment's root is the previous segment's last node, which already counts its members.
    depth_offset = page["segment"].to_numpy()[row] * segment_turns
    already_counted = is_root & (depth_offset > 0)
    keys = _compute_prefix_keys(page, lengths)
    conv_ids = page["conv_id"].combine_chunks()
    # Members that end at a node sort before those that continue past it.
    is_last_segment = ~page["continues"].to_numpy()
    end_nodes = bounds[min_id_row[bounds[1:] - 1]] + lengths
    n_ends = np.bincount(end_nodes[is_last_segment], minlength=bounds[-1])[node_idx]
    columns = [
        page["page"].take(row),
        keys.take(node_idx),
        keys.take(pa.array(node_idx - 1, mask=is_root)),
        starts_before_page
        | (lcp_next[right] >= depth)
        | already_counted
        | (depth == segment_turns),
        depth_offset + depth,
        conv_ids.take(row),
        conv_ids.take(pa.array(parent_row, mask=is_root)),
        pa.array(page["rank"].to_numpy()[left], mask=already_counted),
        pa.array(right + 1 - left, mask=already_counted),
        n_children,
        pa.array(range_sum("is_leaf", left), mask=already_counted),
        pa.array(saved_bytes + range_sum("saved_later", left), mask=already_counted),
        pa.ListArray.from_arrays(
            lengths_to_offsets(n_ends), conv_ids.take(expand_ranges(left, n_ends))
        ),
    ]
    return pa.table(columns, schema=PAGE_NODES_SCHEMA)


def _compute_prefix_keys(page: pa.Table, lengths: np.ndarray) -> pa.Array:
    """Return each candidate's key: the XOR of its segment's `stem` and its prefix's turn hashes."""
    root_idx = lengths_to_offsets(lengths + 1)[:-1]
    turn_hashes = np.zeros((lengths.sum() + len(lengths), 2), np.int64)
    turn_hashes[expand_ranges(root_idx + 1, lengths)] = _hashes_to_numpy(
        pc.list_flatten(page["path"])
    )
    prefix_xor = np.bitwise_xor.accumulate(turn_hashes)
    keys = prefix_xor ^ np.repeat(
        prefix_xor[root_idx] ^ _hashes_to_numpy(page["stem"]), lengths + 1, axis=0
    )
    fixed_size_keys = pa.Array.from_buffers(
        pa.binary(KEY_BYTES), len(keys), [None, pa.py_buffer(keys)]
    )
    return fixed_size_keys.cast(pa.binary())


def _hashes_to_numpy(hashes: pa.ChunkedArray) -> np.ndarray:
    return np.column_stack([field.to_numpy() for field in hashes.flatten()])
