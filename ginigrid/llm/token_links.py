"""Executor-side helpers that map tokens to bytes and link two encodings of a text.

The token boundaries of both encodings split a text into segments, each within exactly one token of
each encoding. Every segment is therefore a *link*: a pair of tokens whose byte spans overlap. A link
is packed into 64 bits: the two token ids, then a flag per token that is set if it starts there.
"""

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from ginigrid.errors import SetupError
from ginigrid.llm.piece_borders import PIECE_SPACE
from ginigrid.llm.text_batches import slice_by_bytes, flatten_bytes
from ginigrid.llm.tokenizing import TokenizerFile

ID_BITS = 30

_FLAG_BITS, _STARTS_A, _STARTS_B = 2, 2, 1
_GROUP_START_MASK = _STARTS_A | _STARTS_B
_TEXT_BYTES, _LINK_BYTES = 1 << 20, 1 << 20
_SEPARATORS = b",|;"

# Byte-level vocabularies map these bytes to themselves, and the rest to U+0100 onward.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = dict(enumerate(sorted(set(range(256)) - set(_PRINTABLE)), 0x100))


def without_special_tokens(tokenizer: TokenizerFile) -> TokenizerFile:
    """Return a version of the tokenizer that treats special token strings as plain text."""
    if tokenizer.library == "sentencepiece":
        return tokenizer
    config = json.loads(tokenizer.content)
    if '"ByteLevel"' not in json.dumps(config["pre_tokenizer"]):
        raise SetupError("only byte-level and SentencePiece tokenizers can be aligned")
    config["added_tokens"] = [
        token for token in config["added_tokens"] if not token["special"]
    ]
    return TokenizerFile(tokenizer.library, json.dumps(config).encode())


def link_texts(
    texts: pa.Array, tokenizer_a: TokenizerFile, tokenizer_b: TokenizerFile
) -> Iterator[pa.StructArray]:
    """Yield ``n_a``, ``n_b``, ``n_groups``, ``n_links`` and packed ``links``, one slice at a time.

    A text has no links unless both encodings decode to exactly that text with a leading space.
    """
    for row_slice in slice_by_bytes(texts, _TEXT_BYTES):
        raw_texts = texts[row_slice].cast(pa.binary())
        prefixed_texts = pc.binary_join_element_wise(b" ", raw_texts, b"")
        encodings = [
            _encode(tokenizer, raw_texts, prefixed_texts)
            for tokenizer in (tokenizer_a, tokenizer_b)
        ]
        is_lossless = pc.greater(pc.binary_length(raw_texts), 0)
        for tokenizer, ids in zip((tokenizer_a, tokenizer_b), encodings):
            decoded = _concat_parts(
                token_bytes(tokenizer).take(ids.values), ids.offsets.to_numpy()
            )
            is_lossless = pc.and_(is_lossless, pc.equal(decoded, prefixed_texts))
        lossless_ids = [
            ids.filter(is_lossless).flatten().to_numpy() for ids in encodings
        ]
        yield _link(
            pc.if_else(is_lossless, prefixed_texts, b""),
            list(zip((tokenizer_a, tokenizer_b), lossless_ids)),
        )


def iter_linked_pairs(links: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each link's ``a_id << ID_BITS | b_id`` and the per-text offsets, one slice at a time."""
    for packed, offsets in _unpack_links(links):
        yield packed >> _FLAG_BITS, offsets


def format_groups(links: pa.Array) -> Iterator[pa.Array]:
    """Format each text's groups as ``a1,a2|b1;a3|b2,b3``, yielding one slice at a time."""
    for packed, offsets in _unpack_links(links):
        flags = packed.astype(np.uint8) & _GROUP_START_MASK
        is_group_start = flags == _GROUP_START_MASK
        starts_a = np.flatnonzero(flags & _STARTS_A)
        starts_b = np.flatnonzero(flags & _STARTS_B)
        is_first_a, is_first_b = is_group_start[starts_a], is_group_start[starts_b]
        ids_a = packed[starts_a] >> (_FLAG_BITS + ID_BITS)
        ids_b = (packed[starts_b] >> _FLAG_BITS) & ((1 << ID_BITS) - 1)

        # A group's A tokens come first, then its B tokens.
        sizes = [
            np.diff(np.flatnonzero(is_first), append=len(is_first))
            for is_first in (is_first_a, is_first_b)
        ]
        is_a = np.repeat(
            np.tile([True, False], len(sizes[0])), np.stack(sizes, axis=1).ravel()
        )
        symbols = np.empty(len(is_a), np.int64)
        symbols[np.flatnonzero(is_a)] = len(_SEPARATORS) * ids_a + 2 * is_first_a
        symbols[np.flatnonzero(~is_a)] = len(_SEPARATORS) * ids_b + is_first_b
        formatted = _build_symbol_table(int(symbols.max(initial=0)).bit_length()).take(
            symbols
        )
        joined = _concat_parts(
            formatted,
            np.searchsorted(starts_a, offsets) + np.searchsorted(starts_b, offsets),
        )
        yield pc.binary_replace_slice(joined, 0, 1, b"").cast(pa.string())


@lru_cache(maxsize=2)
def token_bytes(tokenizer: TokenizerFile) -> pa.Array:
    """Return the decoded bytes of each token, indexed by token id."""
    if tokenizer.library == "sentencepiece":
        processor = SentencePieceProcessor(model_proto=tokenizer.content)
        pieces = processor.id_to_piece(list(range(len(processor))))
        return pa.array(map(_piece_bytes, pieces), pa.large_binary())
    config = json.loads(tokenizer.content)
    bytes_by_id = {
        token_id: token.translate(_UNPRINTABLE).encode("latin-1", "replace")
        for token, token_id in config["model"]["vocab"].items()
    }
    bytes_by_id |= {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    vocab_bytes = [
        bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)
    ]
    return pa.array(vocab_bytes, pa.large_binary())


def _piece_bytes(piece: str) -> bytes:
    if re.fullmatch("<0x[0-9A-F]{2}>", piece):
        return bytes.fromhex(piece[3:5])
    return piece.replace(PIECE_SPACE, " ").encode()


def _encode(
    tokenizer: TokenizerFile, raw_texts: pa.Array, prefixed_texts: pa.Array
) -> pa.ListArray:
    """Encode texts with a leading space. SentencePiece adds its own, so it gets the raw texts."""
    texts = raw_texts if tokenizer.library == "sentencepiece" else prefixed_texts
    return pa.concat_arrays([ids for _, ids in tokenizer.encode(texts)])


def _link(
    texts: pa.Array, encodings: list[tuple[TokenizerFile, np.ndarray]]
) -> pa.StructArray:
    """Link two flat token id arrays that both decode to the concatenated texts."""
    content, text_offsets = flatten_bytes(texts)
    start_flags = np.zeros(len(content) + 1, np.uint8)
    for flag, (tokenizer, ids) in zip((_STARTS_A, _STARTS_B), encodings):
        lengths = np.diff(flatten_bytes(token_bytes(tokenizer))[1]).take(ids)
        start_flags[lengths.cumsum() - lengths] |= flag
    boundaries = np.flatnonzero(start_flags[:-1])
    flags = start_flags[boundaries]
    link_offsets = np.searchsorted(boundaries, text_offsets)

    # Count the token and group starts before each link; the last element is the total.
    indicators = {
        "n_a": flags >> 1,
        "n_b": flags & _STARTS_B,
        "n_groups": flags == _GROUP_START_MASK,
    }
    prefix_sums = {
        name: np.r_[0, indicator.cumsum(dtype=np.int64)]
        for name, indicator in indicators.items()
    }
    ids_a, ids_b = (
        ids.take(prefix_sums[name][1:] - 1).astype(np.int64)
        for name, (_, ids) in zip(("n_a", "n_b"), encodings)
    )
    packed = (((ids_a << ID_BITS) | ids_b) << _FLAG_BITS) | flags
    columns = {
        name: np.diff(prefix_sum[link_offsets])
        for name, prefix_sum in prefix_sums.items()
    }
    columns |= {
        "n_links": np.diff(link_offsets),
        "links": _binary(packed, link_offsets * packed.itemsize),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _unpack_links(links: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for row_slice in slice_by_bytes(links, _LINK_BYTES):
        content, offsets = flatten_bytes(links[row_slice])
        packed = content.view(np.int64)
        yield packed, offsets // packed.itemsize


def _concat_parts(parts: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the parts between each pair of consecutive offsets into one binary value."""
    content, byte_offsets = flatten_bytes(parts)
    return _binary(content, byte_offsets[offsets])


def _binary(content: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


@lru_cache(maxsize=4)
def _build_symbol_table(bits: int) -> pa.Array:
    """Build a lookup table of decimal token ids, each prefixed with every separator in turn."""
    entries = (divmod(symbol, len(_SEPARATORS)) for symbol in range(1 << bits))
    return pa.array(
        (b"%c%d" % (_SEPARATORS[index], token_id) for token_id, index in entries),
        pa.large_binary(),
    )
