"""Incremental token counting that avoids re-encoding entire documents after edits.

`count_tokens` builds a segment tree over each document's pre-tokens. A leaf stores the character and
token counts of a short span of pre-tokens, and an internal node stores the sums of its children. The
tree is serialized to a binary column to be stored alongside the text. `apply_edits` finds the leaves
affected by an edit, re-encodes only their text and updates their ancestors.

Neither function shuffles. Rows are processed independently, including null ids and duplicate rows.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import islice, pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from assaylake.llm.batches import map_texts
from assaylake.llm.chunks import ID_TYPE, ChunkEncoder, split_chunks
from assaylake.llm.documents import text_or_empty, expand_struct

PRE_TOKENS_PER_LEAF = 8

_NODE_TYPE = np.dtype("<i4")
_COUNT_RESULT_SCHEMA = "struct<token_tree: binary, n_tokens: bigint>"
_EDIT_RESULT_SCHEMA = "struct<text: string, token_tree: binary, n_tokens: bigint, reencoded_chars: bigint>"


class TokenTree:
    """Segment tree of (character, token) counts in heap order. Node 1 is the root; leaves fill the second half."""

    def __init__(self, nodes: np.ndarray) -> None:
        self.nodes, self.width = nodes, len(nodes) // 2

    @classmethod
    def over(cls, leaves: np.ndarray) -> Self:
        """Build a tree from the leaves, padding with empty leaves to a power of two."""
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        nodes = np.zeros((2 * width, 2), _NODE_TYPE)
        nodes[width : width + len(leaves)] = leaves
        while width > 1:
            np.add(
                nodes[width : 2 * width : 2],
                nodes[width + 1 : 2 * width : 2],
                out=nodes[width // 2 : width],
            )
            width //= 2
        return cls(nodes)

    @classmethod
    def from_bytes(cls, serialized: bytes) -> Self:
        """Deserialize a `token_tree` value."""
        return cls(np.frombuffer(bytearray(serialized), _NODE_TYPE).reshape(-1, 2))

    @property
    def characters(self) -> int:
        return self.nodes.item(1, 0)

    @property
    def tokens(self) -> int:
        return self.nodes.item(1, 1)

    def leaf_at(self, position: int) -> tuple[int, int, int]:
        """Return the (index, start, end) of the leaf containing a character position, clamped to the text."""
        position = min(max(position, 0), self.characters - 1)
        node = 1
        start = 0
        while node < self.width:
            node *= 2
            if (middle := start + self.nodes.item(node, 0)) <= position:
                node, start = node + 1, middle
        return node - self.width, start, start + self.nodes.item(node, 0)

    def set_leaf(self, leaf: int, value: np.ndarray | int) -> None:
        """Update a leaf and the sums of its ancestors."""
        node = self.width + leaf
        self.nodes[node >> np.arange(node.bit_length())] += value - self.nodes[node]

    def with_leaves(self, replacements: list[tuple[range, np.ndarray]]) -> Self:
        """Replace ranges of leaves, given in ascending order, with new leaves.

        If any range is too short for its new leaves, the tree is rebuilt from the stored counts.
        """
        if all(len(new) <= len(old) for old, new in replacements):
            for old, new in replacements:
                for index, leaf in enumerate(old):
                    self.set_leaf(leaf, new[index] if index < len(new) else 0)
            return self
        old_leaves = self.nodes[self.width :]
        parts = []
        offset = 0
        for old, new in replacements:
            parts += [old_leaves[offset : old.start], new]
            offset = old.stop
        leaves = np.concatenate([*parts, old_leaves[offset:]])
        return self.over(leaves[leaves[:, 0] > 0])


@dataclass
class _EditRegion:
    """A range of leaves affected by edits, with its offsets in the original text and its new text fragments."""

    leaves: range
    start: int
    end: int
    parts: list[str]


def count_tokens(docs: DataFrame, vocabulary: Broadcast[ChunkEncoder]) -> DataFrame:
    """Add `n_tokens` and `token_tree` to each document. Null or empty text has zero tokens."""

    def build_token_trees(texts: pa.Array) -> pa.Array:
        trees = [
            TokenTree.over(leaves)
            for leaves in _leaves(texts, vocabulary.value, PRE_TOKENS_PER_LEAF)
        ]
        return pa.record_batch(_tree_columns(trees)).to_struct_array()

    return expand_struct(
        docs, map_texts(build_token_trees, _COUNT_RESULT_SCHEMA, text_or_empty())
    )


def apply_edits(
    docs: DataFrame, edits: Column, vocabulary: Broadcast[ChunkEncoder]
) -> DataFrame:
    """Edit `count_tokens` output, updating `text`, `token_tree` and `n_tokens` and adding `reencoded_chars`.

    `edits` is an array of (`start`, `end`, `replacement`) with code point offsets into the current text,
    end exclusive. Edits apply in order of start, with ties in array order. Out-of-range offsets are
    clamped, and an edit that overlaps the previous one starts where that one ended. A null end inserts
    and a null replacement deletes. Null arrays and edits with a null start are ignored.
    Null text is treated as empty. A document is fully re-encoded if its tree is null or does not match
    the text length. The result can be edited again.
    """

    def edit_token_trees(
        texts: pa.Array, trees: pa.Array, batch_edits: pa.Array
    ) -> pa.Array:
        return _apply_edits_batch(
            texts.to_pylist(),
            trees.to_pylist(),
            batch_edits.to_pylist(),
            vocabulary.value,
        )

    return expand_struct(
        docs,
        map_texts(
            edit_token_trees,
            _EDIT_RESULT_SCHEMA,
            text_or_empty(),
            col("token_tree"),
            edits,
        ),
    )


def _leaves(
    texts: pa.Array, encoder: ChunkEncoder, chunks_per_leaf: int
) -> list[np.ndarray]:
    """Return each text's (character, token) counts per group of `chunks_per_leaf` consecutive chunks."""
    chunks, bounds = split_chunks(texts)
    prefix_sums = np.zeros((len(chunks) + 1, 2), _NODE_TYPE)
    prefix_sums[1:, 0] = pc.utf8_length(chunks.view(pa.string())).to_numpy().cumsum()
    prefix_sums[1:, 1] = (
        pc.binary_length(encoder.encode_chunks(chunks)).to_numpy().cumsum()
        // ID_TYPE.itemsize
    )
    boundary_sums = (
        prefix_sums[[*range(first, last, chunks_per_leaf), last]]
        for first, last in pairwise(bounds.tolist())
    )
    return [sums[1:] - sums[:-1] for sums in boundary_sums]


def _tree_columns(trees: list[TokenTree]) -> dict[str, pa.Array]:
    return {
        "token_tree": pa.array([tree.nodes.tobytes() for tree in trees], pa.binary()),
        "n_tokens": pa.array([tree.tokens for tree in trees], pa.int64()),
    }


def _find_affected_regions(
    text: str, tree: TokenTree, edits: Iterable[Mapping | None]
) -> list[_EditRegion]:
    """Find the leaf ranges covering each edit plus one character on either side, merging overlaps.

    A leaf boundary depends only on its two adjacent characters. The characters at a region's boundaries
    are unchanged, so text outside the regions encodes as before.
    """
    regions: list[_EditRegion] = []
    end = 0
    for edit in sorted(
        (edit for edit in edits if edit and edit["start"] is not None),
        key=lambda edit: edit["start"],
    ):
        prev_end = end
        start = min(max(edit["start"], end), len(text))
        end = min(max(edit["end"] or 0, start), len(text))
        first_leaf, region_start, _ = tree.leaf_at(start - 1)
        last_leaf, _, region_end = tree.leaf_at(end)
        if regions and first_leaf in regions[-1].leaves:
            region = regions[-1]
            region.parts[-1] = text[prev_end:start]
            region.leaves, region.end = (
                range(region.leaves.start, last_leaf + 1),
                region_end,
            )
        else:
            region = _EditRegion(
                range(first_leaf, last_leaf + 1),
                region_start,
                region_end,
                [text[region_start:start]],
            )
            regions.append(region)
        region.parts += [edit["replacement"] or "", text[end:region_end]]
    return regions


def _splice_regions(text: str, regions: list[_EditRegion]) -> str:
    parts, offset = [], 0
    for region in regions:
        parts += [text[offset : region.start], *region.parts]
        offset = region.end
    return "".join([*parts, text[offset:]])


def _load_or_build_tree(
    text: str, serialized: bytes | None, encoder: ChunkEncoder
) -> tuple[TokenTree, int]:
    """Return the tree and the number of characters encoded, rebuilding if it is missing or its length differs."""
    if serialized and (tree := TokenTree.from_bytes(serialized)).characters == len(
        text
    ):
        return tree, 0
    return TokenTree.over(
        _leaves(pa.array([text]), encoder, PRE_TOKENS_PER_LEAF)[0]
    ), len(text)


def _apply_edits_batch(
    texts: list[str],
    serialized: list[bytes | None],
    edits: list[list | None],
    encoder: ChunkEncoder,
) -> pa.Array:
    trees, rebuild_chars = zip(
        *(
            _load_or_build_tree(text, tree, encoder)
            for text, tree in zip(texts, serialized)
        )
    )
    regions_by_doc = [
        _find_affected_regions(text, tree, doc_edits or ())
        for text, tree, doc_edits in zip(texts, trees, edits)
    ]
    new_texts = pa.array(
        ["".join(region.parts) for regions in regions_by_doc for region in regions],
        pa.string(),
    )
    # Let edited leaves grow to twice the usual size so that small insertions can be applied in place.
    new_leaves = iter(_leaves(new_texts, encoder, 2 * PRE_TOKENS_PER_LEAF))
    updated_trees = [
        tree.with_leaves(
            [
                (region.leaves, new)
                for region, new in zip(regions, islice(new_leaves, len(regions)))
            ]
        )
        for tree, regions in zip(trees, regions_by_doc)
    ]
    region_chars = [
        sum(len(part) for region in regions for part in region.parts)
        for regions in regions_by_doc
    ]
    columns = {
        "text": pa.array(map(_splice_regions, texts, regions_by_doc), pa.string()),
        **_tree_columns(updated_trees),
        "reencoded_chars": pa.array(np.add(region_chars, rebuild_chars), pa.int64()),
    }
    return pa.record_batch(columns).to_struct_array()
