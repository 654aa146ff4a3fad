"""Encode texts inside Spark tasks, producing exactly the same ids as the tokenizer's own library."""

import hashlib
import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache, partial
from importlib.metadata import version
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ginigrid.errors import SetupError
from ginigrid.llm.piece_borders import PieceBorders
from ginigrid.llm.text_batches import slice_by_bytes, flatten_bytes

_LIBRARY_BY_EXTENSION = {".json": "tokenizers", ".model": "sentencepiece"}
_SLICE_BYTES = 2 << 20
_LIBRARY_CALL_BYTES = 16 << 10
_MAX_REMEMBERED_BYTES = 16 << 20
# Increment whenever this module's ids change for any text, to invalidate cached counts.
_ENCODING_REVISION = 2

# Tokenizer steps that never depend on context across the splits made by `_find_word_boundaries`.
_LOCAL_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_LOCAL_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
# Latin, Greek and Cyrillic letters, which those steps process independently of adjacent characters.
_PLAIN_LETTERS = [letter for letter in map(chr, range(0x530)) if letter.isalpha()]

BatchEncodeFn = Callable[[list[str]], list[list[int]]]
ArrowEncodeFn = Callable[[pa.Array], pa.ListArray]


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer's vocabulary file, serialized with the job so executors need no local copy."""

    library: str
    content: bytes = field(repr=False)

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> "TokenizerFile":
        """Read a ``.json`` or ``.model`` file from ``folder``, by default ``$TOKENIZER_DIR``."""
        path = Path(folder or os.environ.get("TOKENIZER_DIR", "")) / name
        if path.suffix not in _LIBRARY_BY_EXTENSION or not path.is_file():
            raise SetupError(
                f"{path} is no .json or .model tokenizer; is TOKENIZER_DIR set?"
            )
        return cls(_LIBRARY_BY_EXTENSION[path.suffix], path.read_bytes())

    @property
    def version_digest(self) -> str:
        """Hash of the vocabulary, library version and encoding revision, which can all affect ids."""
        version_info = (
            f"{self.library} {version(self.library)} {_ENCODING_REVISION}\n".encode()
        )
        return hashlib.sha256(version_info + self.content).hexdigest()

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, pa.ListArray]]:
        """Encode non-null UTF-8 byte strings a few megabytes at a time, yielding each slice and its ids.

        No special tokens, truncation or padding are applied. Invalid bytes decode as U+FFFD, and
        special token strings inside a text get the library's default handling.
        """
        encode = _get_encoder(self)
        for row_slice in slice_by_bytes(texts, _SLICE_BYTES):
            yield row_slice, encode(texts[row_slice])
        # Workers are reused across tasks, so release the scratch memory their allocators would retain.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()


@lru_cache(maxsize=2)
def _get_encoder(file: TokenizerFile) -> ArrowEncodeFn:
    """Return an encoder, cached per Python worker across tasks. Alignment needs two cache slots."""
    if file.library == "sentencepiece":
        processor = SentencePieceProcessor(model_proto=file.content)
        if borders := PieceBorders.of(processor):
            return _PieceEncoder(borders).encode
        return partial(_encode_whole_texts, partial(processor.encode, num_threads=1))
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(file.content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if encodes_words_independently(json.loads(file.content)):
        return _WordEncoder(tokenizer).encode
    return partial(_encode_whole_texts, partial(_encode_with_library, tokenizer))


def encodes_words_independently(config: dict) -> bool:
    """Return whether encoding word by word is known to give the same ids as encoding the whole text."""
    normalizer = config["normalizer"]
    pre_tokenizer = config["pre_tokenizer"] or {"type": None}
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    *split_steps, last_step = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    if (
        last_step["type"] != "ByteLevel"
        or last_step["add_prefix_space"]
        or config["model"].get("dropout")
    ):
        return False
    for token in config["added_tokens"]:
        is_context_sensitive = any(
            map(token.get, ("lstrip", "rstrip", "single_word", "normalized"))
        )
        if (
            is_context_sensitive
            or token["content"].isalpha()
            or re.search(r"\s|\w[!-/]", token["content"])
        ):
            return False
    if split_steps:
        return split_steps == [_LOCAL_SPLIT] and all(
            step in _LOCAL_NORMALISERS for step in normalizers
        )
    return last_step.get("use_regex", True) and not normalizers


class _WordCache:
    """Builds each text's token ids from cached words, calling ``encode_new`` on cache misses."""

    def __init__(self, encode_new: ArrowEncodeFn) -> None:
        self._encode_new = encode_new
        self._words = pa.array([], pa.binary())
        self._ids = _unpack_ids([])
        self._uses = np.zeros(0, np.uint32)

    def encode(
        self, content: np.ndarray, text_offsets: np.ndarray, word_offsets: np.ndarray
    ) -> pa.ListArray:
        """Return the token ids of each text in ``content``, given its text and word byte offsets."""
        buffers = [
            None,
            pa.py_buffer(word_offsets.astype(np.int32)),
            pa.py_buffer(content),
        ]
        words = pa.Array.from_buffers(pa.binary(), len(word_offsets) - 1, buffers)
        dict_encoded = words.dictionary_encode()
        ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        token_offsets = ids.offsets.take(np.searchsorted(word_offsets, text_offsets))
        return pa.ListArray.from_arrays(token_offsets, ids.values)

    def _recall(self, distinct_words: pa.Array) -> pa.ListArray:
        """Look up or encode each word, evicting the least frequently used when the cache is full."""
        word_indices = pc.index_in(self._words, distinct_words)
        hit_indices = pc.indices_nonzero(word_indices.is_valid()).to_numpy()
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[word_indices.drop_null().to_numpy()] = hit_indices
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))

        self._uses[hit_indices] += 1
        self._uses = np.append(self._uses, np.ones(len(new_words), np.uint32))
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, self._encode_new(new_words)])
        ids = self._ids.take(cache_indices)
        while (
            len(self._uses)
            and self._words.nbytes + self._ids.nbytes > _MAX_REMEMBERED_BYTES
        ):
            keep_mask = self._uses > np.median(self._uses)
            self._words, self._ids = self._words.filter(keep_mask), self._ids.filter(
                keep_mask
            )
            self._uses = self._uses[keep_mask]
        return ids


class _PieceEncoder:
    """Encodes texts in segments (mostly words) whose boundaries no SentencePiece token crosses."""

    def __init__(self, borders: PieceBorders) -> None:
        self._borders = borders
        self._memory = _WordCache(partial(_encode_whole_texts, borders.ids_of))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        texts = texts.cast(pa.binary())
        prefixed_texts = pc.if_else(
            pc.equal(texts, b""), b"", pc.binary_replace_slice(texts, 0, 0, b" ")
        )
        content, offsets = flatten_bytes(prefixed_texts)
        return self._memory.encode(
            content, offsets, self._borders.starts(content, offsets)
        )


class _WordEncoder:
    """Encodes texts word by word, calling the library only for uncached words.

    The library spends most of its time on normalization and pre-tokenization. Words of plain letters
    skip both: they are translated with a precomputed per-letter mapping and passed to the model.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer, self._memory = tokenizer, _WordCache(self._encode_new)
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._openers = {
            byte for token in added_tokens for byte in token.content.encode()[:1]
        }
        self._spellings: dict[int, str] = {}
        for letter in [" ", *_PLAIN_LETTERS]:
            normalized = (
                tokenizer.normalizer.normalize_str(letter)
                if tokenizer.normalizer
                else letter
            )
            if normalized == " " or normalized.isalpha():
                pieces = tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
                self._spellings[ord(letter)] = "".join(piece for piece, _ in pieces)
        self._is_plain = re.compile(
            f" ?[{''.join(map(chr, self._spellings)).strip()}]+"
        ).fullmatch

    def encode(self, texts: pa.Array) -> pa.ListArray:
        content, offsets = flatten_bytes(texts)
        return self._memory.encode(
            content, offsets, _find_word_boundaries(content, offsets, self._openers)
        )

    def _encode_new(self, words: pa.Array) -> pa.ListArray:
        packed = []
        fallback_indices = []
        tokenize = self._tokenizer.model.tokenize
        for i, raw_word in enumerate(words.to_numpy(zero_copy_only=False)):
            if self._is_plain(word := raw_word.decode(errors="replace")):
                tokens = tokenize(word.translate(self._spellings))
                packed.append(array("i", [token.id for token in tokens]).tobytes())
            else:
                packed.append(b"")
                fallback_indices.append(i)
        fallbacks = words.take(pa.array(fallback_indices, pa.int64()))
        for i, ids in zip(
            fallback_indices,
            _encode_packed(partial(_encode_with_library, self._tokenizer), fallbacks),
        ):
            packed[i] = ids
        return _unpack_ids(packed)


def _encode_with_library(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def _encode_whole_texts(ids_of: BatchEncodeFn, texts: pa.Array) -> pa.ListArray:
    return _unpack_ids(_encode_packed(ids_of, texts))


def _encode_packed(ids_of: BatchEncodeFn, texts: pa.Array) -> list[bytes]:
    """Encode each text as packed int32 ids, in small batches because library results are memory-heavy."""
    packed = []
    for row_slice in slice_by_bytes(texts, _LIBRARY_CALL_BYTES):
        raw_texts = texts[row_slice].to_numpy(zero_copy_only=False)
        encoded = ids_of([text.decode(errors="replace") for text in raw_texts])
        packed += [array("i", ids).tobytes() for ids in encoded]
    return packed


def _unpack_ids(packed: list[bytes]) -> pa.ListArray:
    offsets = np.r_[
        0, np.fromiter(map(len, packed), np.int64, len(packed)).cumsum() // 4
    ]
    values = np.frombuffer(b"".join(packed), np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _find_word_boundaries(
    content: np.ndarray, text_offsets: np.ndarray, added_first_bytes: set[int]
) -> np.ndarray:
    """Return the byte offsets where texts can be split safely, including the end offset.

    Splits occur at ``text_offsets``; before a space and around a newline, unless more whitespace
    follows; and between an ASCII letter and a punctuation character from ``!`` to ``/``.

    The library keeps a whitespace run intact at the end of a text or before an added token, so runs
    are not split before ``text_offsets`` or ``added_first_bytes``, the first bytes of added tokens.
    """
    current_bytes = content[:-1]
    next_bytes = content[1:]
    # All non-ASCII whitespace starts with one of the bytes C2, E1, E2 and E3.
    next_is_visible = (
        (next_bytes > 0x20) & (next_bytes != 0xC2) & (next_bytes - np.uint8(0xE1) >= 3)
    )
    next_is_visible[
        text_offsets[(text_offsets > 0) & (text_offsets < len(content))] - 1
    ] = False
    for first_byte in added_first_bytes:
        next_is_visible &= next_bytes != first_byte
    is_line_end = (current_bytes == ord("\n")) & next_is_visible
    is_letter = (current_bytes | 0x20) - np.uint8(ord("a")) < 26
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[:-2] = ((current_bytes == ord(" ")) & next_is_visible) | is_line_end
    is_boundary[1:-1] |= (
        is_letter & (next_bytes >= ord("!")) & (next_bytes <= ord("/"))
    ) | is_line_end
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
