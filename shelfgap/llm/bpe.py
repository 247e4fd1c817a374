"""Vectorized byte-level byte-pair encoding (BPE) and decoding.

The symbols of all distinct words in a batch are stored in one flat array. Each iteration merges the lowest-ranked
pair in every word, then looks up the new pairs' ranks by binary search over the sorted pair keys. No shuffle is needed.
"""

import json
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from shelfgap.llm.words import (
    PART_BYTES,
    lists,
    sizes_to_offsets,
    chunk_slices,
    concat_ranges,
    text_chunk_slices,
)

OTHER, LETTER, NUMBER, SPACE = range(4)
# The code points with the Unicode property White_Space.
WHITESPACE_CODE_POINTS = [
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
# Suffixes that form a separate word together with a preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Bytes that map to themselves in vocabulary files. All others map to code points starting at U+0100.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

NO_MERGE = np.iinfo(np.int32).max
# Splitting a text just before a match does not change the pre-tokenization of either side.
_SAFE_SPLIT_PATTERN = re.compile(rb"(?<=[!-~])\s")


@dataclass(frozen=True)
class Vocabulary:
    """An array-backed BPE tokenizer. Its size depends only on the vocabulary file."""

    tokens: pa.Array
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    joinable: np.ndarray
    special_ids: dict[str, int]

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a byte-level BPE vocabulary from a local JSON file in the `tokenizers` library format."""
        spec = json.loads(Path(path).read_text("utf-8"))
        _validate_byte_level_bpe(spec)
        vocab = spec["model"]["vocab"]
        special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        unprintable = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
        char_to_byte = {chr(byte): byte for byte in PRINTABLE_BYTES} | {
            chr(256 + n): byte for n, byte in enumerate(unprintable)
        }
        id_to_bytes = {
            id_: bytes(map(char_to_byte.get, token))
            for token, id_ in vocab.items()
            if token not in special_ids
        }
        id_to_bytes |= {id_: token.encode() for token, id_ in special_ids.items()}
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        keys = np.array(
            [vocab[left] << 32 | vocab[right] for left, right in pairs], np.int64
        )
        joinable = np.zeros((256, 256), bool)
        for left, right in pairs:
            joinable[char_to_byte[left[-1]], char_to_byte[right[0]]] = True
        return cls(
            tokens=pa.array(
                [id_to_bytes.get(id_, b"") for id_ in range(max(id_to_bytes) + 1)],
                pa.large_binary(),
            ),
            byte_ids=np.array(
                [vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
                np.int32,
            ),
            pair_keys=np.append(np.sort(keys), np.iinfo(np.int64).max),
            pair_ranks=np.append(np.argsort(keys), NO_MERGE).astype(np.int32),
            merged_ids=np.array(
                [vocab[left + right] for left, right in pairs], np.int32
            ),
            joinable=joinable,
            special_ids=special_ids,
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Special token strings in the text are mapped to their special ids."""
        special_tokens = sorted(self.special_ids, key=len, reverse=True)
        special_pattern = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})".encode()
        )
        split_texts = [
            special_pattern.split(text or b"")
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        ids, offsets = self._encode_plain(
            [segment for segments in split_texts for segment in segments[0::2]]
        )
        special_counts = np.array([len(segments) // 2 for segments in split_texts])
        segment_offsets = sizes_to_offsets(special_counts + 1)
        special_ids = [
            self.special_ids[token.decode()]
            for segments in split_texts
            for token in segments[1::2]
        ]
        ids = np.insert(
            ids,
            offsets[concat_ranges(segment_offsets[:-1] + 1, special_counts)],
            special_ids,
        )
        return lists(offsets[segment_offsets] + sizes_to_offsets(special_counts), ids)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to text. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        in_vocab = (ids >= 0) & (ids < len(self.tokens))
        offsets = sizes_to_offsets(in_vocab)[
            sizes_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ]
        joined = pc.binary_join(
            lists(offsets, self.tokens.take(ids[in_vocab])),
            pa.scalar(b"", pa.large_binary()),
        )
        return pa.array(
            [text.decode("utf-8", "replace") for text in joined.to_pylist()],
            pa.string(),
        )

    def _encode_plain(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts that contain no special tokens, returning a flat id array and each text's offset in it."""
        chunked_texts = [list(_pieces(text)) for text in texts]
        all_chunks = [chunk for chunks in chunked_texts for chunk in chunks]
        batches = chunk_slices(
            np.array([len(chunk) for chunk in all_chunks]), PART_BYTES
        )
        ids, counts = map(
            np.concatenate,
            zip(*[self._encode_together(all_chunks[batch]) for batch in batches]),
        )
        return (
            ids,
            sizes_to_offsets(counts)[
                sizes_to_offsets([len(chunks) for chunks in chunked_texts])
            ],
        )

    def _encode_together(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode a batch, returning a flat id array and per-text token counts. Each distinct word is merged once."""
        data = b"".join(texts)
        text_offsets = sizes_to_offsets([len(text) for text in texts])
        raw = np.frombuffer(data, np.uint8)
        is_start = find_word_starts(data, text_offsets)
        # Splitting between bytes that no merge rule joins is safe, and breaks up even very long words.
        is_start[1:] |= ~self.joinable[raw[:-1], raw[1:]]
        word_offsets = np.append(np.flatnonzero(is_start), len(raw))
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        codes = words.indices.to_numpy()
        lengths = pc.binary_length(words.dictionary).to_numpy()
        unique_word_starts = np.empty(len(lengths), np.int64)
        unique_word_starts[codes] = word_offsets[:-1]
        ids, counts = self._merge(
            self.byte_ids[raw[concat_ranges(unique_word_starts, lengths)]], lengths
        )
        tokens_per_word = counts[codes]
        id_offsets = sizes_to_offsets(tokens_per_word)[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return ids[
            concat_ranges(sizes_to_offsets(counts)[codes], tokens_per_word)
        ], np.diff(id_offsets)

    def _merge(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply all BPE merges to concatenated words of the given lengths, returning their ids and new lengths."""
        offsets = sizes_to_offsets(lengths)
        output = np.full(len(symbols), -1, np.int32)
        positions = np.arange(len(symbols), dtype=np.int32)
        is_start = np.zeros(len(symbols), bool)
        is_start[offsets[:-1]] = True
        ranks = self._ranks(symbols, is_start, positions)
        while len(symbols):
            word_starts = np.flatnonzero(is_start)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, word_starts),
                np.diff(word_starts, append=len(symbols)),
            )
            is_active = min_ranks != NO_MERGE
            output[positions[~is_active]] = symbols[~is_active]
            merge_idx = _drop_overlapping_merges(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            symbols[merge_idx], is_active[merge_idx + 1], ranks[merge_idx] = (
                self.merged_ids[ranks[merge_idx]],
                False,
                -1,
            )
            active = np.flatnonzero(is_active)
            symbols = symbols[active]
            ranks = ranks[active]
            positions = positions[active]
            is_start = is_start[active]
            new_idx = np.flatnonzero(ranks < 0)
            stale_idx = np.concatenate([new_idx, new_idx[~is_start[new_idx]] - 1])
            ranks[stale_idx] = self._ranks(symbols, is_start, stale_idx)
        return output[output >= 0], np.diff(sizes_to_offsets(output >= 0)[offsets])

    def _ranks(
        self, symbols: np.ndarray, is_start: np.ndarray, left_idx: np.ndarray
    ) -> np.ndarray:
        """Look up the merge rank of the pair starting at each index in `left_idx`."""
        right_idx = (left_idx + 1) % max(len(symbols), 1)
        pairs = pa.array(
            symbols[left_idx].astype(np.int64) << 32 | symbols[right_idx]
        ).dictionary_encode()
        keys = pairs.dictionary.to_numpy()
        key_idx = np.searchsorted(self.pair_keys, keys)
        ranks = np.where(
            self.pair_keys[key_idx] == keys, self.pair_ranks[key_idx], NO_MERGE
        )
        return np.where(is_start[right_idx], NO_MERGE, ranks[pairs.indices.to_numpy()])


def find_word_starts(data: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Pre-tokenize concatenated UTF-8 texts, returning a boolean mask of the bytes that start a word.

    A word is a contraction; a run of letters, of numbers or of other characters, with an optional leading space; or
    a run of whitespace, excluding its last character if more text follows.
    """
    code_points = np.frombuffer(
        data.decode("utf-8", "surrogateescape").encode("utf-32-le", "surrogatepass"),
        np.uint32,
    )
    widths = 1 + np.searchsorted([0x80, 0x800, 0x10000], code_points, "right") * (
        (code_points >> 11) != 0xD800 >> 11
    )
    byte_offsets = sizes_to_offsets(widths)
    # Pad by three elements to keep lookaheads in bounds. The end of the last text also counts as a text start.
    is_text_start = np.zeros(len(code_points) + 3, bool)
    is_text_start[np.searchsorted(byte_offsets, text_offsets)] = True
    code_points = np.append(code_points, np.zeros(3, np.uint32))
    classes = _classify_code_points(code_points)
    starts = is_text_start.copy()
    starts[1:] |= classes[1:] != classes[:-1]
    last_spaces = np.flatnonzero(
        (classes[:-1] == SPACE) & (classes[1:] != SPACE) & ~is_text_start[1:]
    )
    starts[last_spaces] = True
    starts[last_spaces[code_points[last_spaces] == ord(" ")] + 1] = False
    apostrophes = np.flatnonzero(starts & (code_points == ord("'")))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[
                (code_points[matches + offset] == ord(letter))
                & ~is_text_start[matches + offset]
            ]
        starts[matches + 1], starts[matches + 1 + len(suffix)] = False, True
    is_start = np.zeros(len(data), bool)
    is_start[byte_offsets[:-1]] = starts[:-3]
    return is_start


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace the `text` column with `token_ids`, without adding special tokens, truncating or padding.

    Null or empty text yields no tokens, and there is no length limit. All rows are preserved, including duplicates.
    Other columns pass through, but an existing `token_ids` is overwritten. Empty input produces no rows.
    """
    return _map_column_in_chunks(
        docs,
        "text",
        "string",
        "token_ids array<int>",
        lambda texts: [vocabulary.encode(texts)],
    )


def decode(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace the `token_ids` column with `text`, keeping special tokens. A null list decodes to an empty string.

    Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD. Otherwise behaves like `encode`.
    """
    return _map_column_in_chunks(
        rows,
        "token_ids",
        "array<int>",
        "text string",
        lambda ids: [vocabulary.decode(ids)],
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Like `encode`, but also decode the ids into a `decoded` column in the same pass."""

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids = vocabulary.encode(texts)
        return [ids, vocabulary.decode(ids)]

    return _map_column_in_chunks(
        docs,
        "text",
        "string",
        "token_ids array<int>, decoded string",
        encode_and_decode,
    )


def _map_column_in_chunks(
    rows: DataFrame, source: str, source_type: str, fields: str, func: Callable
) -> DataFrame:
    """Apply `func` to the `source` column in bounded chunks, replacing it with the resulting `fields`."""
    result_schema = StructType.fromDDL(fields)
    rows = rows.drop(*result_schema.names).withColumn(
        source, col(source).cast(source_type)
    )
    # Give pass-through columns positional names, because names containing a dot cannot be passed to Python.
    renamed_df = rows.toDF(
        *[name if name == source else f"_{i}" for i, name in enumerate(rows.columns)]
    )

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch[source]
            passthrough = batch.drop_columns([source])
            for chunk in (
                text_chunk_slices(values)
                if source_type == "string"
                else _chunk_id_lists(values)
            ):
                columns = [*passthrough[chunk].columns, *func(values[chunk])]
                yield pa.record_batch(
                    columns, names=[*passthrough.schema.names, *result_schema.names]
                )

    mapped_df = renamed_df.mapInArrow(
        map_batches, StructType([*renamed_df.drop(source).schema, *result_schema])
    )
    return mapped_df.toDF(*rows.drop(source).columns, *result_schema.names)


def _pieces(text: bytes) -> Iterator[bytes]:
    """Split a long text into chunks of about `PART_BYTES` to bound memory use. Shorter texts are yielded whole."""
    start = 0
    while boundary := _SAFE_SPLIT_PATTERN.search(text, start + PART_BYTES):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def _chunk_id_lists(id_lists: pa.Array) -> Iterator[slice]:
    return chunk_slices(
        pc.list_value_length(id_lists).fill_null(0).to_numpy(), PART_BYTES
    )


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Classify each code point as `LETTER`, `NUMBER`, `SPACE` or `OTHER`."""
    lookup = np.zeros(
        max(int(code_points.max()), *WHITESPACE_CODE_POINTS) + 1, np.uint8
    )
    present = np.zeros(len(lookup), bool)
    present[code_points] = True
    present[0xD800:0xE000] = False
    characters = pa.array([chr(code_point) for code_point in np.flatnonzero(present)])
    is_letter, is_number = (
        np.asarray(predicate(characters))
        for predicate in (pc.utf8_is_alpha, pc.utf8_is_numeric)
    )
    lookup[present] = np.select([is_letter, is_number], [LETTER, NUMBER], OTHER)
    lookup[WHITESPACE_CODE_POINTS] = SPACE
    return lookup[code_points]


def _drop_overlapping_merges(merge_idx: np.ndarray) -> np.ndarray:
    """Keep every other index in each run of consecutive indices, so that `aaa` merges into `aa` and `a`."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(merge_idx, prepend=-2) > 1, merge_idx, 0)
    )
    return merge_idx[(merge_idx - run_starts) % 2 == 0]


def _validate_byte_level_bpe(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported = [
        spec.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported += [
        token.get(flag)
        for token in spec["added_tokens"]
        for flag in ("single_word", "lstrip", "rstrip")
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        raise ValueError(
            "Only plain byte-level BPE is supported, without a normalizer, dropout or word affixes."
        )
