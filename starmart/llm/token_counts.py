"""Update token counts incrementally after edits, without re-encoding whole documents.

Each document has a segment tree. Leaves are runs of whole pre-tokens, split only where no token can
cross the boundary, and each node stores its subtree's character and token counts. Character counts
locate the leaves an edit affects; only those are re-encoded, and their ancestors are updated.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starmart.llm.columns import sanitize_text, with_struct_fields
from starmart.llm.tokens import Encoder, encoder_for, read_tokenizer_definition
from starmart.llm.workers import make_text_udf

LEAF_CHARS = 128

# A safe split point depends on a space and the character after it, so both count as context.
_SPLIT_CONTEXT_CHARS = 2
_TOKEN_COUNT_TYPE = pa.struct({"n_tokens": pa.int64(), "token_tree": pa.binary()})

# (start, exclusive end, replacement text)
Edit = tuple[int, int, str]


class TokenTree:
    """Segment tree of character and token counts. The root is 1; n has children 2n and 2n + 1."""

    def __init__(self, sums: np.ndarray):
        self._sums = sums

    @classmethod
    def of(cls, leaves: Sequence[Sequence[int]]) -> "TokenTree":
        """Build a tree from the (character count, token count) pair of each leaf."""
        capacity = 1 << max(len(leaves) - 1, 0).bit_length()
        sums = np.zeros((2 * capacity, 2), "<i4")
        sums[capacity : capacity + len(leaves)] = np.reshape(leaves, (-1, 2))
        tree = cls(sums)
        tree._add_up(0, capacity - 1)
        return tree

    @classmethod
    def from_bytes(cls, data: bytes) -> "TokenTree":
        return cls(np.frombuffer(data, "<i4").reshape(-1, 2).copy())

    def to_bytes(self) -> bytes:
        return self._sums.tobytes()

    @property
    def n_chars(self) -> int:
        return self._sums.item(1, 0)

    @property
    def n_tokens(self) -> int:
        return self._sums.item(1, 1)

    @property
    def _n_leaves(self) -> int:
        return len(self._sums) // 2

    def leaf_at(self, position: int) -> tuple[int, int, int]:
        """Return the index, start and end of the leaf containing or nearest to ``position``."""
        position = min(max(position, 0), self.n_chars - 1)
        node, start, n_leaves = 1, 0, self._n_leaves
        while node < n_leaves:
            node *= 2
            left_chars = self._sums.item(node, 0)
            if position >= start + left_chars:
                node, start = node + 1, start + left_chars
        return node - n_leaves, start, start + self._sums.item(node, 0)

    def replace(self, first: int, last: int, leaves: Sequence[Sequence[int]]) -> None:
        """Replace leaves ``first`` through ``last``. Earlier leaves keep their indices.

        If the new leaves do not fit in the range, the tree is rebuilt from its stored counts.
        """
        current_leaves = self._sums[self._n_leaves :]
        if len(leaves) > last - first + 1:
            tail = current_leaves[last + 1 :]
            self._sums = self.of(
                [*current_leaves[:first], *leaves, *tail[tail[:, 0] > 0]]
            )._sums
            return
        current_leaves[first : last + 1] = 0
        current_leaves[first : first + len(leaves)] = np.reshape(leaves, (-1, 2))
        self._add_up(first, last)

    def _add_up(self, first: int, last: int) -> None:
        """Recompute the ancestors of a range of leaves."""
        low = first + self._n_leaves
        high = last + self._n_leaves
        while low > 1:
            low, high = low // 2, high // 2
            children = self._sums[2 * low : 2 * high + 2]
            np.add(children[::2], children[1::2], out=self._sums[low : high + 1])


@dataclass
class _EditRegion:
    """Leaves ``first`` through ``last``, their character range, and the edits that affect them."""

    first: int
    last: int
    start: int
    end: int
    edits: list[Edit]

    def edited(self, text: str) -> str:
        return _splice_edits(text, self.edits, self.start, self.end)


def _splice_edits(text: str, edits: Iterable[Edit], start: int, end: int) -> str:
    parts = []
    for edit_start, edit_end, replacement in edits:
        parts += text[start:edit_start], replacement
        start = edit_end
    return "".join([*parts, text[start:end]])


def _normalize_edits(edits: list[dict | None] | None, length: int) -> Iterator[Edit]:
    """Yield edits sorted by start, clamped to the text bounds and trimmed to avoid overlaps."""
    cursor = 0
    valid_edits = (edit for edit in edits or () if edit and edit["start"] is not None)
    for edit in sorted(valid_edits, key=lambda edit: edit["start"]):
        start = min(max(edit["start"], cursor), length)
        cursor = min(max(edit["end"] or 0, start), length)
        yield start, cursor, edit["text"] or ""


def _find_edit_regions(tree: TokenTree, edits: Iterable[Edit]) -> list[_EditRegion]:
    regions: list[_EditRegion] = []
    for edit in edits:
        first, start, _ = tree.leaf_at(edit[0] - _SPLIT_CONTEXT_CHARS)
        last, _, end = tree.leaf_at(edit[1])
        if not regions or first > regions[-1].last:
            regions.append(_EditRegion(first, last, start, end, []))
        regions[-1].last, regions[-1].end = last, end
        regions[-1].edits.append(edit)
    return regions


def _split_into_leaves(
    encoder: Encoder, texts: Iterable[tuple[str, int]]
) -> Iterator[list[tuple[int, int]]]:
    """Split each text into leaves of its given minimum size and count their tokens in one batch."""
    split_texts = [
        re.findall(rf"(?s).{{{size}}}.*?{encoder.cut_pattern}|.+", text)
        for text, size in texts
    ]
    counts = iter(encoder.count(list(chain.from_iterable(split_texts))))
    return (
        list(zip(map(len, parts), islice(counts, len(parts)))) for parts in split_texts
    )


def _build_token_trees(definition: str, texts: pa.Array) -> pa.Array:
    texts_with_leaf_size = ((text, LEAF_CHARS) for text in texts.to_pylist())
    trees = map(
        TokenTree.of, _split_into_leaves(encoder_for(definition), texts_with_leaf_size)
    )
    return pa.array(
        [(tree.n_tokens, tree.to_bytes()) for tree in trees], _TOKEN_COUNT_TYPE
    )


def _choose_leaf_size(region: _EditRegion, edited_text: str) -> int:
    """Scale the leaf size up to 4x to fit the region's existing slots and avoid a tree rebuild."""
    growth_factor = -(
        -len(edited_text) // ((region.last - region.first + 1) * LEAF_CHARS)
    )
    return LEAF_CHARS * min(max(growth_factor, 1), 4)


def _update_token_trees(
    definition: str,
    result: pa.DataType,
    texts: pa.Array,
    trees: pa.Array,
    edit_lists: pa.Array,
) -> pa.Array:
    documents, to_encode = [], []
    for text, tree_bytes, raw_edits in zip(
        texts.to_pylist(), trees.to_pylist(), edit_lists.to_pylist()
    ):
        tree = tree_bytes and TokenTree.from_bytes(tree_bytes)
        if not tree or tree.n_chars != len(text):
            raise ValueError(
                "A token tree does not belong to its text; count the text again"
            )
        edits = list(_normalize_edits(raw_edits, len(text)))
        regions = _find_edit_regions(tree, edits)
        for region in regions:
            edited_text = region.edited(text)
            to_encode.append((edited_text, _choose_leaf_size(region, edited_text)))
        documents.append((_splice_edits(text, edits, 0, len(text)), tree, regions))

    rows = []
    region_leaves = _split_into_leaves(encoder_for(definition), to_encode)
    for text, tree, regions in documents:
        changes = list(zip(regions, region_leaves))
        for region, leaves in reversed(changes):
            tree.replace(region.first, region.last, leaves)
        reencoded_chars = sum(chars for _, leaves in changes for chars, _ in leaves)
        rows.append((tree.n_tokens, tree.to_bytes(), text, reencoded_chars))
    return pa.array(rows, result)


def count_tokens(
    docs: DataFrame, tokenizer_path: str | None = None, text: str = "text"
) -> DataFrame:
    """Add ``n_tokens`` and the ``token_tree`` to store with the text. A null text has 0 tokens."""
    build_trees = partial(_build_token_trees, read_tokenizer_definition(tokenizer_path))
    return with_struct_fields(
        docs,
        make_text_udf(docs.sparkSession, build_trees, _TOKEN_COUNT_TYPE)(
            sanitize_text(text)
        ),
    )


def apply_edits(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    text: str = "text",
    edits: str = "edits",
) -> DataFrame:
    """Edit ``count_tokens`` output: update the text, count and tree, and add ``reencoded_chars``.

    ``edits`` is an array of structs with ``start``, exclusive ``end`` and replacement ``text``.
    Offsets are code points in the original text, clamped to its bounds and to the previous edit's
    end. Edits are applied by start, with ties in input order. A null end inserts, a null text
    deletes, and a null array, edit or start is a no-op. The result can be edited again.
    """
    result_type = pa.struct(
        [*_TOKEN_COUNT_TYPE, (text, pa.string()), ("reencoded_chars", pa.int64())]
    )
    update_trees = partial(
        _update_token_trees, read_tokenizer_definition(tokenizer_path), result_type
    )
    update_udf = make_text_udf(docs.sparkSession, update_trees, result_type)
    return with_struct_fields(
        docs, update_udf(sanitize_text(text), col("token_tree"), col(edits))
    )
