"""Tests that sequence packing matches a token-level deficit round-robin and round-trips losslessly."""

import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from seriesloom.llm import encoding
from seriesloom.llm.encoding import Encoding
from seriesloom.llm.mixture import QuotaSchedule, plan_quotas, compute_turn_offsets
from seriesloom.llm.packing import assemble_sequences, pack_mixture
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, make_df

DOCS_SCHEMA = "doc_id bigint, text string, source string"
TOKENIZER_EDGE_CASES = [
    "it's  DON'T '\ns",
    "é ́x ΟΔΟΣ İ",
    "a<|endoftext|>b <|endoftext|>",
    "1,000.5\x1c\x85end",
]


def tokenizer_path(name="word_bpe_49k.json"):
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def word_bpe():
    return Encoding.from_file(tokenizer_path(), end_id=1, by_word=True)


def reference_deficit_round_robin(num_tokens, quotas, deficits, first_queue=0, width=8):
    """Return the queue index for each token in a window, updating ``deficits`` in place."""
    if width == 1 or not num_tokens:
        return [first_queue] * num_tokens
    half = width // 2
    credit = deficits[first_queue, width] + num_tokens * sum(
        quotas[first_queue : first_queue + half]
    )
    left_tokens, deficits[first_queue, width] = divmod(
        credit, sum(quotas[first_queue : first_queue + width])
    )
    halves = (left_tokens, first_queue), (num_tokens - left_tokens, first_queue + half)
    return [
        queue
        for share, start in halves
        for queue in reference_deficit_round_robin(share, quotas, deficits, start, half)
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 60), max_size=8), st.integers(1, 20), st.integers(0, 50))
def test_resuming_at_any_offset_matches_sequential_run(quotas, window, phase):
    stream = []
    deficits = Counter()
    sent_counts = Counter()
    while remaining := sum(quotas) - len(stream):
        stream += reference_deficit_round_robin(
            min(remaining, window - (phase + len(stream)) % window), quotas, deficits
        )
    assert Counter(stream) == Counter(dict(enumerate(quotas)))
    for stream_offset, queue in enumerate(stream, phase):
        group_quotas = [
            sum(quotas[queue >> level << level :][: 1 << level]) for level in range(4)
        ]
        schedule = QuotaSchedule(phase, 5, queue, group_quotas)
        queue_offset = 5 + sent_counts[queue]
        for start, stop in ((queue_offset, queue_offset + 1), (0, 99)):
            queue_starts, stream_starts = compute_turn_offsets(
                schedule, window, start, stop
            )
            turn_idx = np.searchsorted(queue_starts, queue_offset, side="right") - 1
            assert (
                stream_starts[turn_idx] + queue_offset - queue_starts[turn_idx]
                == stream_offset
            )
        sent_counts[queue] += 1


def test_deficits_stay_exact_after_trillions_of_tokens():
    first_quota = 3 * 10**13 + 7
    second_quota = 10**14 + 1
    window = 2048
    (queue_offset,), (stream_offset,) = compute_turn_offsets(
        QuotaSchedule(0, 0, 0, [first_quota, first_quota + second_quota]),
        window,
        first_quota - 999,
        first_quota - 998,
    )
    assert stream_offset % window == 0 and queue_offset == int(
        stream_offset
    ) * first_quota // (first_quota + second_quota)


def test_remaining_sources_continue_by_weight_when_one_is_exhausted():
    assert list(
        plan_quotas({"a": 10, "b": 100, "c": 100}, {"a": 1, "b": 2, "c": 0.5})
    ) == [
        *(("a", 0, 0, 10), ("b", 0, 0, 20), ("c", 0, 0, 5)),
        *(("b", 35, 20, 80), ("c", 35, 5, 20), ("c", 135, 25, 75)),
    ]


def test_caching_encoder_matches_tokenizer(word_bpe, monkeypatch):
    monkeypatch.setattr(encoding, "_REMEMBERED_WORDS", 150)
    encoder = encoding._CachingEncoder(word_bpe.definition, 1, 2, True)
    tokenizer = Tokenizer.from_str(word_bpe.definition)
    for texts in (
        [""],
        *(
            [generate_text(seed, 90), *TOKENIZER_EDGE_CASES, *EDGE_CASE_TEXTS[1:]]
            for seed in range(4)
        ),
    ):
        ids = [
            np.frombuffer(value, "<u2").tolist()
            for value in encoder.encode(pa.array(texts)).to_pylist()
        ]
        assert ids == [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
        ]


def test_word_encoder_fast_path_matches_tokenizer(word_bpe):
    tokenizer = Tokenizer.from_str(word_bpe.definition)
    rng = random.Random(0)
    characters = [c for c in map(chr, range(33, 0x370)) if not c.isspace()] + list(
        "aeinst'.,!" * 60
    )
    words = [
        "".join(rng.choices(characters, k=rng.randint(1, 6))) for _ in range(20_000)
    ]
    expected = [
        word.ids for word in tokenizer.encode_batch(words, add_special_tokens=False)
    ]
    assert list(map(encoding._make_word_encoder(tokenizer), words)) == expected


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_packing_round_trips_documents_and_fills_sequences(spark, name, by_word):
    texts = [
        *EDGE_CASE_TEXTS,
        *TOKENIZER_EDGE_CASES,
        *(generate_text(seed, 5 * seed) for seed in range(30)),
        generate_text(99, 5000),
    ]
    docs_df = make_df(
        spark,
        [(n, text, [None, "a", "b", "c", "d"][n % 5]) for n, text in enumerate(texts)],
        DOCS_SCHEMA,
        3,
    )
    packed_df = pack_mixture(
        docs_df, Encoding.from_file(tokenizer_path(name), 1, by_word=by_word), length=64
    )
    pieces = packed_df.collect()
    tokenizer = Tokenizer.from_file(str(tokenizer_path(name)))

    def concat_token_ids(group_col, offset_col):
        ids = defaultdict(list)
        for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
            assert (
                piece[offset_col] == len(ids[piece[group_col]])
                and 4 * piece.length == len(piece.ids) > 0
            )
            ids[piece[group_col]] += np.frombuffer(piece.ids, "<u4").tolist()
        return [ids[group_id] for group_id in range(len(ids))]

    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]
    assert concat_token_ids("doc_id", "start") == expected
    assert all(piece.doc_tokens == len(expected[piece.doc_id]) for piece in pieces)
    sequences = concat_token_ids("sequence_id", "offset")
    assert {len(ids) for ids in sequences[:-1]} == {64} and len(sequences[-1]) <= 64
    assembled = sorted(assemble_sequences(packed_df, length=64, pad_id=9).collect())
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in assembled] == [
        (ids + [9] * 64)[:64] for ids in sequences
    ]


def test_by_word_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        Encoding.from_file(tokenizer_path("byte_bpe_50k.json"), 1, by_word=True)
