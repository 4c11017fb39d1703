"""Linear-time byte-level BPE encoding and decoding, producing the same token ids as tiktoken.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is
*compatible*: running BPE on the pair's bytes yields the same two tokens. The encoder therefore does
not replay merges over the text. It greedily picks the longest match that is compatible with the
previous token and backtracks at a dead end. Each prefix has a unique encoding, so it backtracks
from each position at most once.

Bytes are stored as Latin-1 strings so that the Aho-Corasick automaton can search them.
"""

import base64
import re
import struct
from collections.abc import Callable, Hashable, Sequence
from functools import cached_property
from itertools import repeat
from operator import add
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.arrays import lengths_to_offsets, to_lists
from ordermill.llm.frames import Columns, text_or_empty, with_computed_columns
from ordermill.llm.words import utf8_bytes, sanitize_utf8

# GPT-2 pre-tokenization pattern: contractions, words, numbers, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Use large slices because the cached words are rehashed for every slice.
SLICE_BYTES = 3 * 2**20

# Letters and numbers added after Unicode 16, which tiktoken still splits as other symbols.
_NEWER_CODE_POINTS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F
    12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2
    18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF
    1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
    2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_CHARACTERS = re.compile(
    re.sub(
        r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), f"[{_NEWER_CODE_POINTS}]"
    )
)

# Leading UTF-8 bytes of all whitespace characters.
_WHITE_SPACE_FIRST_BYTES = (0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0xC2, 0xE1, 0xE2, 0xE3)

_MAX_TOKENS = 2**22
_NO_TOKEN = -1
_MEMO_PAIRS = 600_000
_MEMO_STRETCH_BYTES = 18 * 2**20


class Tokenizer:
    """A BPE tokenizer defined by a vocabulary (token bytes by id) and a pre-tokenization pattern.

    Lower ids merge first. There are no special tokens. Lookup tables are built lazily in each
    process on the first encode and are never serialized.
    """

    def __init__(self, tokens: Sequence[bytes], pattern: str = SPLIT_PATTERN) -> None:
        if len({token for token in tokens if len(token) == 1}) < 256:
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        if len(tokens) > _MAX_TOKENS:
            raise ValueError(
                f"A vocabulary is broadcast, so it may hold {_MAX_TOKENS} tokens"
            )
        self.tokens = list(tokens)
        self.pattern = pattern

    @classmethod
    def from_rank_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> "Tokenizer":
        """Load a ``.tiktoken`` file, which has one base64-encoded token and its rank per line."""
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
        return cls(
            [by_rank.get(rank, b"") for rank in range(max(by_rank) + 1)], pattern
        )

    def __reduce__(self) -> tuple:
        return type(self), (self.tokens, self.pattern)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. ``texts`` must not contain nulls."""
        data, offsets = utf8_bytes(sanitize_utf8(texts))
        splits = (
            _find_piece_boundaries(data, offsets)
            if self.pattern == SPLIT_PATTERN
            else offsets
        )
        ids, byte_offsets = utf8_bytes(
            self._encoder.packed_ids(_to_binary_array(data, splits))
        )
        return ids.view("<i4"), byte_offsets[np.searchsorted(splits, offsets)] // 4

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each row of ids to bytes. Out-of-vocabulary ids decode to empty bytes."""
        valid = (ids >= 0) & (ids < len(self.tokens))
        data, ends = utf8_bytes(
            self._spellings.take(np.where(valid, ids, len(self.tokens)))
        )
        return _to_binary_array(data, ends[offsets])

    def byte_lengths(self, ids: np.ndarray) -> np.ndarray:
        """Return the byte length of each token in ``ids``."""
        return np.diff(utf8_bytes(self._spellings)[1])[ids]

    @cached_property
    def _encoder(self) -> "_BacktrackingEncoder":
        return _BacktrackingEncoder(self.tokens, self.pattern)

    @cached_property
    def _spellings(self) -> pa.Array:
        return pa.array([*self.tokens, b""], pa.large_binary())


def encode(docs: DataFrame, tokenizer: Tokenizer, text_col: str = "text") -> DataFrame:
    """Add ``token_ids``. Null or empty text yields no tokens; invalid UTF-8 becomes U+FFFD."""
    tokenizer_bc = broadcast_tokenizer(docs, tokenizer)

    def encode_texts(texts: pa.Array) -> Columns:
        return {"token_ids": to_lists(*tokenizer_bc.value.encode(texts))}

    return with_computed_columns(
        docs, text_or_empty(text_col), encode_texts, "token_ids array<int>", SLICE_BYTES
    )


def decode(
    docs: DataFrame, tokenizer: Tokenizer, token_ids: str = "token_ids"
) -> DataFrame:
    """Add a binary ``decoded`` column. Null arrays, null ids and unknown ids yield empty bytes."""
    tokenizer_bc = broadcast_tokenizer(docs, tokenizer)

    def decode_ids(id_lists: pa.Array) -> Columns:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        return {"decoded": tokenizer_bc.value.decode(ids, offsets)}

    return with_computed_columns(docs, F.col(token_ids), decode_ids, "decoded binary")


def round_trip(
    docs: DataFrame, tokenizer: Tokenizer, text_col: str = "text", packed: bool = False
) -> DataFrame:
    """Run ``encode`` and ``decode`` in one pass, without sending the ids via the JVM in between.

    If ``packed`` is true, ``token_ids`` is binary, as in a training file: four little-endian bytes
    per id.
    """
    tokenizer_bc = broadcast_tokenizer(docs, tokenizer)

    def encode_and_decode(texts: pa.Array) -> Columns:
        ids, offsets = tokenizer_bc.value.encode(texts)
        token_ids = (
            _to_binary_array(ids, 4 * offsets) if packed else to_lists(ids, offsets)
        )
        return {
            "token_ids": token_ids,
            "decoded": tokenizer_bc.value.decode(ids, offsets),
        }

    schema = f"token_ids {'binary' if packed else 'array<int>'}, decoded binary"
    return with_computed_columns(
        docs, text_or_empty(text_col), encode_and_decode, schema, SLICE_BYTES
    )


def broadcast_tokenizer(docs: DataFrame, tokenizer: Tokenizer) -> Broadcast:
    """Broadcast a tokenizer so that workers reuse its lookup tables and caches across tasks."""
    return docs.sparkSession.sparkContext.broadcast(tokenizer)


def _to_binary_array(data: np.ndarray, byte_offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    array = pa.Array.from_buffers(pa.large_binary(), len(byte_offsets) - 1, buffers)
    return array.cast(pa.binary())


def _find_piece_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the text boundaries and the offsets where ``SPLIT_PATTERN`` always starts a piece.

    A piece always starts at a space not followed by whitespace, and at an ASCII non-letter after an
    ASCII letter. The resulting chunks are mostly single words, which repeat and so cache well.
    """
    current_bytes, next_bytes = data[:-1], data[1:]
    is_letter = (data | 0x20) - ord("a") < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (next_bytes < 0x80)
    spaces = np.flatnonzero(current_bytes == ord(" "))
    is_boundary[spaces[~np.isin(next_bytes[spaces], _WHITE_SPACE_FIRST_BYTES)]] = True
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class _BoundedCache(dict):
    """A memoization cache that is cleared entirely when it reaches its size limit."""

    def __init__(self, compute: Callable) -> None:
        self._compute = compute

    def __missing__(self, key: Hashable) -> object:
        if len(self) >= _MEMO_PAIRS:
            self.clear()
        value = self[key] = self._compute(key)
        return value


class _BacktrackingEncoder:
    """An encoder with the lookup tables and caches for one vocabulary. Tokens are held as ids."""

    def __init__(self, tokens: Sequence[bytes], pattern: str) -> None:
        self._splitter = regex.compile(pattern)
        if self._splitter.groups:
            raise ValueError("The split pattern must not have capturing groups")
        self._spellings = [*(token.decode("latin-1") for token in tokens), ""]
        self._lengths = list(map(len, self._spellings))
        self._ranks = {
            token: rank for rank, token in enumerate(self._spellings) if token
        }
        self._next_shorter = [
            self._longest_prefix(token[:-1]) for token in self._spellings
        ]
        # The automaton reports matches by end position, so search in reverse to get them by start.
        self._automaton = ahocorasick.Automaton()
        for token, rank in self._ranks.items():
            self._automaton.add_word(token[::-1], rank)
        self._automaton.make_automaton()
        self._compatible = _BoundedCache(self._merges_back)
        self._known = self._known_ids = pa.array([], pa.binary())

    def packed_ids(self, chunks: pa.Array) -> pa.Array:
        """Return each chunk's ids as little-endian 32-bit integers, encoding only cache misses."""
        if self._known.nbytes + self._known_ids.nbytes > _MEMO_STRETCH_BYTES:
            # Frequent words tend to be cached first, so evict the newer half.
            half = len(self._known) // 2
            self._known, self._known_ids = self._known[:half], self._known_ids[:half]
        n_cached = len(self._known)
        dict_encoded = pa.concat_arrays([self._known, chunks]).dictionary_encode()
        self._known = dict_encoded.dictionary
        new_ids = list(
            map(self._encode, self._known[n_cached:].to_numpy(zero_copy_only=False))
        )
        self._known_ids = pa.concat_arrays(
            [self._known_ids, pa.array(new_ids, pa.binary())]
        )
        pa.default_memory_pool().release_unused()
        return self._known_ids.take(dict_encoded.indices[n_cached:])

    def _encode(self, chunk: bytes) -> bytes:
        ids = []
        for piece in self._latin_pieces(chunk):
            ids += (
                (self._ranks[piece],)
                if piece in self._ranks
                else self._backtrack(piece)
            )
        return struct.pack(f"<{len(ids)}I", *ids)

    def _latin_pieces(self, chunk: bytes) -> list[str]:
        text = chunk.decode()
        if chunk.isascii():
            return self._splitter.findall(text)
        matches = self._splitter.finditer(
            _NEWER_CHARACTERS.sub("\N{REPLACEMENT CHARACTER}", text)
        )
        return [
            text[match.start() : match.end()].encode().decode("latin-1")
            for match in matches
        ]

    def _backtrack(self, piece: str) -> list[int]:
        longest = self._longest_matches(piece)
        lengths = self._lengths
        compatible = self._compatible
        stack = [_NO_TOKEN]
        dead_ends = set()
        position = 0
        token = longest[0]
        while position < len(piece):
            end = position + lengths[token]
            if token == _NO_TOKEN:
                dead_ends.add(position)
                position -= lengths[stack[-1]]
                token = self._next_shorter[stack.pop()]
            elif end not in dead_ends and compatible[stack[-1] * _MAX_TOKENS + token]:
                stack.append(token)
                position, token = end, longest[end]
            else:
                token = self._next_shorter[token]
        return stack[1:]

    def _longest_matches(self, piece: str) -> list[int]:
        """Return the longest token starting at each position, plus a trailing ``_NO_TOKEN``."""
        longest, last_end = [_NO_TOKEN], -1
        for end, token in self._automaton.iter(piece[::-1]):
            if end != last_end:
                longest.append(token)
                last_end = end
        return longest[::-1]

    def _longest_prefix(self, text: str) -> int:
        while text and text not in self._ranks:
            text = text[:-1]
        return self._ranks.get(text, _NO_TOKEN)

    def _merges_back(self, pair_key: int) -> bool:
        """Check whether BPE on two tokens' bytes yields them. The first may be ``_NO_TOKEN``."""
        first, second = (
            self._spellings[token] for token in divmod(pair_key, _MAX_TOKENS)
        )
        parts = list(first + second)
        get_rank = self._ranks.get
        ranks = [
            *map(get_rank, map(add, parts, parts[1:]), repeat(_MAX_TOKENS)),
            _MAX_TOKENS,
        ]
        while (min_rank := min(ranks)) < _MAX_TOKENS:
            merge_index = ranks.index(min_rank)
            parts[merge_index] += parts.pop(merge_index + 1)
            del ranks[merge_index]
            for left in range(
                max(merge_index - 1, 0), min(merge_index + 1, len(parts) - 1)
            ):
                ranks[left] = get_rank(parts[left] + parts[left + 1], _MAX_TOKENS)
        return parts == ([first, second] if first else [second])
