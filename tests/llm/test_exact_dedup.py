"""Test the perfect hash and exact deduplication, both among new documents and against stored history."""

import hashlib
import re

import numpy as np
import pytest

from seriesloom.llm import queries
from seriesloom.llm.perfect_hash import PerfectHash
from tests.llm.support import make_documents_df, make_df

DOCS_SCHEMA = "doc_id bigint, text string"


@pytest.mark.parametrize("count", [0, 1, 2, 64, 5000])
def test_hash_is_minimal_and_perfect(count):
    digests = np.random.default_rng(count).integers(0, 2**64, (count, 4), np.uint64)
    digests[:, :3] = 7
    perfect_hash = PerfectHash.build(digests)
    assert sorted(perfect_hash.slots(digests)) == list(range(count))
    assert (
        perfect_hash == PerfectHash.build(digests[::-1])
        and 8 * len(perfect_hash.bits) <= 4 * count + 256
    )


def test_build_rejects_duplicate_digests():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.ones((2, 4), np.uint64))
