"""Tests that chunked SentencePiece encoding matches the library's whole-text encoding on synthetic text."""

import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from ginigrid.llm.piece_borders import PIECE_SPACE, PieceBorders
from tests.llm.test_tokens import PIECES, encode_texts, library_ids, load


@pytest.fixture(scope="module")
def processor():
    return SentencePieceProcessor(model_proto=load(PIECES).content)


def test_splits_text_into_words_digits_and_line_breaks(processor):
    text = b" some   words\nand 42"
    starts = PieceBorders.of(processor).starts(
        np.frombuffer(text, np.uint8), np.array([0, len(text)])
    )
    chunks = [text[start:stop] for start, stop in zip(starts, starts[1:])]
    assert chunks == [b" some", b"   words", b"\n", b"and", b" ", b"4", b"2"]


@pytest.mark.parametrize("space", [" ", PIECE_SPACE])
def test_token_ids_match_library_for_every_piece_in_random_context(processor, space):
    rng = random.Random(0)
    pieces = processor.id_to_piece(list(range(len(processor))))
    texts = [
        (rng.choice(pieces) + piece + rng.choice(pieces)).replace(PIECE_SPACE, space)
        for piece in pieces
    ]
    assert encode_texts(load(PIECES), texts) == library_ids(PIECES)(texts)


def test_token_ids_match_library_for_mixed_spaces_invalid_bytes_and_empty_texts():
    rng = random.Random(1)
    fragments = [
        b" ",
        b" " * 9,
        PIECE_SPACE.encode(),
        b"\xe2\x96",
        b"\x81",
        b"\xff",
        b"\x00",
        b"\x01",
        b"\n",
        b"\r",
    ]
    fragments += [
        "с".encode(),
        "\N{REPLACEMENT CHARACTER}".encode(),
        b"<s>",
        b"<0x0A>",
        b"a",
        b".",
        b"7",
    ]
    texts = [
        b"".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(30_000)
    ] + [b"ab" * 200_000]
    assert encode_texts(load(PIECES), texts) == library_ids(PIECES)(
        [text.decode(errors="replace") for text in texts]
    )
    assert encode_texts(load(PIECES), [b"", b""]) == [[], []]


@pytest.mark.parametrize(
    "changed",
    [
        {
            "normalize": lambda self, text: SentencePieceProcessor.normalize(
                self, text.lower()
            )
        },
        {
            "normalize": lambda self, text: SentencePieceProcessor.normalize(
                self, text.strip(" ")
            )
        },
        {"is_byte": lambda self, id_: False},
        {"get_score": lambda self, ids: [-0.5] * len(ids)},
    ],
)
def test_context_dependent_model_has_no_split_boundaries(changed):
    model = type("Changed", (SentencePieceProcessor,), changed)(
        model_proto=load(PIECES).content
    )
    assert PieceBorders.of(model) is None
