"""Byte-pair encoding (BPE) and decoding with end-of-word suffixes, using a JSON tokenizer file.

A short word is stored as two contiguous arrays: its symbols and the merge rank of each adjacent
pair. Each step finds the lowest rank, merges that pair and updates the two neighboring ranks.
Words with the same number of symbols are processed together as rows of one matrix, and each
distinct word in a batch is merged once. The scan is quadratic, so the rare long word uses a heap.

Token ids are packed as little-endian unsigned 32-bit integers, the format that training data
loaders memory-map. No shuffle is required.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers import Regex, normalizers, pre_tokenizers

from branchledger.llm.arrays import (
    lengths_to_offsets,
    pack_binary,
    ranges,
    split_words,
    unpack_binary,
)
from branchledger.llm.corpus import doc_id, select_id_and_text, map_batches

DEFAULT_FILE = "word_bpe_49k.json"
SHORT_WORD_BYTES = 64
TOKEN_ID = np.dtype("<u4")

# The normalization pipeline this module implements, in tokenizer file format.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# Within the Latin blocks, Unicode versions agree on case and character class, and NFC is a no-op.
_FIRST_NORMALIZATION_UNSAFE_CHAR = chr(0x250)


def encode_documents(docs: DataFrame, tokenizer: WordBpe) -> DataFrame:
    """Return `doc_id` and packed `token_ids` for each text, without adding tokens or truncating.

    Null, empty and blank texts produce no tokens. Invalid UTF-8 bytes are read as U+FFFD. Document
    ids are passed through without validation.
    """
    return map_batches(
        select_id_and_text(docs),
        lambda batch: [batch["doc_id"], tokenizer.encode(batch["text"])],
        "doc_id long, token_ids binary",
    )


def decode_documents(encoded: DataFrame, tokenizer: WordBpe) -> DataFrame:
    """Return `doc_id` and the `decoded` text of `token_ids`.

    Null decodes to an empty string, and unknown token ids are skipped.
    """
    return map_batches(
        encoded.select(doc_id(), "token_ids"),
        lambda batch: [batch["doc_id"], tokenizer.decode(batch["token_ids"])],
        "doc_id long, decoded string",
    )


def encode_and_decode(docs: DataFrame, tokenizer: WordBpe) -> DataFrame:
    """Encode and decode in a single pass, returning `doc_id`, `token_ids` and `decoded`."""

    def round_trip_batch(batch: pa.RecordBatch) -> list:
        token_ids = tokenizer.encode(batch["text"])
        return [batch["doc_id"], token_ids, tokenizer.decode(token_ids)]

    return map_batches(
        select_id_and_text(docs),
        round_trip_batch,
        "doc_id long, token_ids binary, decoded string",
    )


@dataclass(frozen=True)
class WordBpe:
    """A BPE vocabulary and merge table, stored as arrays bounded by the tokenizer file's size."""

    tokens: pa.Array
    specials: dict[str, int]
    pattern: str
    # Token id of each byte: row 0 within a word, row 1 at the end of a word.
    byte_ids: np.ndarray
    # Sorted mergeable pairs, the rank of each pair, and the merged token id for each rank.
    pairs: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray

    @classmethod
    def load(cls, path: str | None = None) -> WordBpe:
        """Load a tokenizer file, defaulting to `DEFAULT_FILE` in `$TOKENIZER_DIR`."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        spec = json.loads(Path(path).read_bytes())
        model = spec["model"]
        word_suffix = model.get("end_of_word_suffix")
        normalizer_specs = (spec["normalizer"] or {}).get("normalizers")
        if not word_suffix or normalizer_specs != _NORMALIZERS or spec["decoder"]:
            raise ValueError(
                f"{path} is not a lower-casing BPE with word ends and no decoder"
            )

        specials = {token["content"]: token["id"] for token in spec["added_tokens"]}
        vocab = model["vocab"] | specials
        merges = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in model["merges"]], np.int64
        )
        pairs = merges[:, 0] << 32 | merges[:, 1]
        byte_ids = [
            [vocab[char + suffix] for char in _byte_level_alphabet()]
            for suffix in ("", word_suffix)
        ]
        return cls(
            tokens=pa.array(sorted(vocab, key=vocab.get)),
            specials=specials,
            pattern=spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"],
            byte_ids=np.array(byte_ids, np.int32),
            pairs=np.sort(pairs),
            pair_ranks=np.argsort(pairs).astype(np.int32),
            merged_ids=merges[:, 2].astype(np.int32),
        )

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """Encode each text as packed token ids.

        Texts are first split into chunks on whitespace, since no token or normalization spans it.
        """
        chunks = split_words(*unpack_binary(texts))
        split_chunk = self._word_splitter()
        words_by_chunk = [
            split_chunk(chunk.decode(errors="replace")) for chunk in chunks.distinct
        ]
        words = pa.array(
            chain.from_iterable(words_by_chunk), pa.string()
        ).dictionary_encode()
        word_offsets = lengths_to_offsets([*map(len, words_by_chunk)])

        ids, offsets = self._merge_words(words.dictionary)
        ids, offsets = _gather_ragged(
            ids, offsets, words.indices.to_numpy(), word_offsets
        )
        return pack_binary(
            *_gather_ragged(
                ids.astype(TOKEN_ID), offsets, chunks.numbers, chunks.offsets
            )
        )

    def decode(self, token_ids: pa.Array) -> pa.StringArray:
        """Join the raw vocabulary tokens with spaces, since the tokenizer file has no decoder."""
        data, offsets = unpack_binary(token_ids)
        ids = data.view(TOKEN_ID)
        offsets = offsets // TOKEN_ID.itemsize
        unknown_idx = np.flatnonzero(ids >= len(self.tokens))
        ids = np.delete(ids, unknown_idx)
        offsets = offsets - np.searchsorted(unknown_idx, offsets)
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, self.tokens.take(ids)), " "
        )

    def _word_splitter(self) -> Callable[[str], list[str]]:
        """Build a function that normalizes a chunk and splits it into words and special tokens.

        Outside the Latin blocks the result depends on the Unicode tables in use, so those chunks
        are delegated to `tokenizers`, the library that defines the file format.
        """
        find_words = regex.compile(self.pattern).findall
        normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        splitter = pre_tokenizers.Split(Regex(self.pattern), "removed", invert=True)
        specials_pattern = regex.compile(
            r"(\L<specials>)", specials=[*self.specials] or [" "]
        )

        def split_chunk(chunk: str) -> list[str]:
            if chunk.isalpha() and chunk.isascii():
                return [chunk.lower()]
            if chunk in self.specials:
                return [chunk]
            for special in self.specials:
                if special in chunk:
                    return [
                        word
                        for part in specials_pattern.split(chunk)
                        for word in split_chunk(part)
                    ]
            if max(chunk, default="") < _FIRST_NORMALIZATION_UNSAFE_CHAR:
                return find_words(chunk.lower())
            return [
                word
                for word, _ in splitter.pre_tokenize_str(
                    normalizer.normalize_str(chunk)
                )
            ]

        return split_chunk

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up each pair's merge rank, using the number of merges for unmergeable pairs."""
        pairs = left.astype(np.int64) << 32 | right
        idx = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[idx] == pairs, self.pair_ranks[idx], len(self.pairs))

    def _merge_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's token ids as a ragged array.

        Merging is done in place: a word's tokens overwrite its leading symbols.
        """
        data, offsets = unpack_binary(words)
        starts, lengths = offsets[:-1], np.diff(offsets)
        symbols = self.byte_ids[0][data]
        symbols[offsets[1:] - 1] = self.byte_ids[1][data[offsets[1:] - 1]]
        for special, token_id in self.specials.items():
            if (word_idx := words.index(special).as_py()) >= 0:
                symbols[starts[word_idx]], lengths[word_idx] = token_id, 1

        counts = self._merge_short(symbols, starts, lengths)
        long_words = np.flatnonzero(lengths > SHORT_WORD_BYTES)
        ranks = (
            dict(zip(self.pairs.tolist(), self.pair_ranks.tolist()))
            if len(long_words)
            else {}
        )
        for word_idx in long_words:
            tokens = self._merge_long(
                symbols[offsets[word_idx] : offsets[word_idx + 1]].tolist(), ranks
            )
            (
                symbols[starts[word_idx] : starts[word_idx] + len(tokens)],
                counts[word_idx],
            ) = tokens, len(tokens)
        return symbols[ranges(starts, counts)], lengths_to_offsets(counts)

    def _merge_short(
        self, flat_symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Merge short words in place and return the remaining symbol count of each word."""
        no_merge_rank = len(self.pairs)
        counts = lengths.copy()
        initial_ranks = self._ranks(flat_symbols[:-1], flat_symbols[1:])
        active_words = np.empty(0, np.int64)
        symbols = np.empty((0, SHORT_WORD_BYTES), np.int32)
        ranks = np.empty((0, SHORT_WORD_BYTES - 1), np.int32)

        for width in range(SHORT_WORD_BYTES, 1, -1):
            new_words = np.flatnonzero(lengths == width)
            symbol_idx = starts[new_words, None] + np.arange(width)
            active_words = np.concatenate([active_words, new_words])
            symbols = np.concatenate([symbols, flat_symbols[symbol_idx]])
            ranks = np.concatenate([ranks, initial_ranks[symbol_idx[:, :-1]]])

            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(merge_pos)), merge_pos]
            done = min_ranks == no_merge_rank
            flat_symbols[starts[active_words[done], None] + np.arange(width)] = symbols[
                done
            ]
            counts[active_words[done]] = width

            keep_mask = (np.arange(width) != merge_pos[:, None]) & ~done[:, None]
            active_words = active_words[~done]
            merge_pos = merge_pos[~done]
            symbols = symbols[keep_mask].reshape(len(active_words), width - 1)
            ranks = ranks[keep_mask[:, :-1]].reshape(len(active_words), width - 2)
            symbols[np.arange(len(active_words)), merge_pos] = self.merged_ids[
                min_ranks[~done]
            ]
            for boundary in (merge_pos - 1, merge_pos):
                rows = np.flatnonzero((boundary >= 0) & (boundary < width - 2))
                left = boundary[rows]
                ranks[rows, left] = self._ranks(
                    symbols[rows, left], symbols[rows, left + 1]
                )

        flat_symbols[starts[active_words]], counts[active_words] = symbols[:, 0], 1
        return counts

    def _merge_long(self, symbols: list[int], ranks: dict[int, int]) -> list[int]:
        """Merge one long word in the same order as `_merge_short`, using a heap and linked list."""
        tombstone = -1
        symbols.append(tombstone)
        next_idx = list(range(1, len(symbols) + 1))
        prev_idx = list(range(-1, len(symbols) - 1))
        heap: list[tuple[int, int]] = []

        def get_rank(left: int) -> int | None:
            if symbols[left] == tombstone:
                return None
            return ranks.get(symbols[left] << 32 | symbols[next_idx[left]])

        def push_candidate(left: int) -> None:
            if (rank := get_rank(left)) is not None:
                heapq.heappush(heap, (rank, left))

        for left in range(len(symbols)):
            push_candidate(left)
        while heap:
            rank, left = heapq.heappop(heap)
            if get_rank(left) == rank:
                right = next_idx[left]
                symbols[left], symbols[right] = int(self.merged_ids[rank]), tombstone
                next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                push_candidate(prev_idx[left])
                push_candidate(left)
        return [symbol for symbol in symbols if symbol != tombstone]


def _gather_ragged(
    values: np.ndarray,
    offsets: np.ndarray,
    indices: np.ndarray,
    index_offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the rows of ragged `values` selected by each row of ragged `indices`."""
    lengths = np.diff(offsets)[indices]
    return (
        values[ranges(offsets[indices], lengths)],
        lengths_to_offsets(lengths)[index_offsets],
    )


def _byte_level_alphabet() -> list[str]:
    """Return the byte-level BPE alphabet: visible bytes map to themselves, the rest to U+0100+."""
    substitutes = map(chr, range(0x100, 0x200))
    return [
        chr(b) if chr(b).isprintable() and b != 0x20 else next(substitutes)
        for b in range(256)
    ]
