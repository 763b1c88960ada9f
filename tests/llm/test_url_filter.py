"""Tests for URL filtering, compared against brute-force rule matching. All hosts are fictional."""

import random

import pytest

from seriesloom.llm.url_filter import apply_url_rules
from tests.llm.support import make_df

PAGES_SCHEMA = "page_id bigint, url string"
RULES_SCHEMA = "verdict string, host string, path string"


@pytest.mark.parametrize(
    "rule",
    [("deny", "a.test", "/"), ("block", "a.test/b", ""), ("block", "a.test", "b")],
)
def test_rejects_malformed_rules(spark, rule):
    with pytest.raises(ValueError):
        apply_url_rules(make_df(spark, [], PAGES_SCHEMA), [rule])
