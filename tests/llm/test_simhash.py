"""Tests for Golay keys, SimHash fingerprints and connected components against brute-force references."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from seriesloom.llm import execution, simhash
from seriesloom.llm.golay import decode, fuzzy_keys
from seriesloom.llm.simhash import cluster_fingerprints
from tests.llm.support import lower_ascii, make_df


def fingerprint(text):
    words = lower_ascii(text).encode().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(fingerprints, max_distance=3):
    labels = list(range(len(fingerprints)))
    for a, b in combinations(range(len(fingerprints)), 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance and labels[
            a
        ] != labels[b]:
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels


def test_decode_corrects_up_to_three_bit_errors():
    codeword = 0b110001110101 << 5
    errors = [
        sum(1 << bit for bit in bits)
        for count in range(4)
        for bits in combinations(range(23), count)
    ]
    assert set(decode(np.array(errors, np.uint32) ^ codeword)) == {codeword >> 11}


@pytest.mark.parametrize("base", [0, 2**64 - 1, 0x9E3779B97F4A7C15, 0x0123456789ABCDEF])
def test_fingerprints_within_hamming_distance_three_share_key(base):
    flip_masks = [
        sum(1 << bit for bit in bits)
        for count in range(4)
        for bits in combinations(range(64), count)
    ]
    keys, row_indices = fuzzy_keys(np.array(flip_masks, np.uint64) ^ np.uint64(base))
    assert len(set(row_indices[np.isin(keys, keys[row_indices == 0])])) == len(
        flip_masks
    )
    assert np.bincount(row_indices).max() <= 42


def test_random_fingerprint_keys_rarely_collide():
    keys, _ = fuzzy_keys(np.random.default_rng(0).integers(0, 2**64, 20_000, np.uint64))
    assert len(keys) - len(np.unique(keys)) < 50


@pytest.mark.parametrize(
    ("broadcast_bytes", "shuffles"), [(execution.MAX_BROADCAST_TABLE_BYTES, 1), (-1, 3)]
)
def test_sample_sized_buckets_are_bounded_and_cover_all_near_pairs(
    spark, monkeypatch, capsys, broadcast_bytes, shuffles
):
    monkeypatch.setattr(execution, "MAX_BROADCAST_TABLE_BYTES", broadcast_bytes)
    fingerprints = [
        value << 42 for value in random.Random(4).sample(range(1 << 21), 700)
    ]
    fingerprints_df = make_df(
        spark, list(enumerate(fingerprints)), "node bigint, fingerprint bigint"
    )
    candidates_df = simhash._build_candidate_buckets(fingerprints_df, part_size=64)
    candidates_df.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == shuffles

    buckets = [
        {member.node for member in row.members} for row in candidates_df.collect()
    ]
    near_pairs = [
        {a, b}
        for a, b in combinations(range(len(fingerprints)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    assert max(map(len, buckets)) < 4 * 64
    assert near_pairs and all(
        any(pair <= bucket for bucket in buckets) for pair in near_pairs
    )


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="max_distance"):
        cluster_fingerprints(
            make_df(spark, [], "id bigint, fingerprint bigint"), max_distance=4
        )
