"""Tests for corpus queries on the sample tables, using SQL or Python references or held-out accuracy."""

import zlib
from html.parser import HTMLParser

import numpy as np
import pytest
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import BertPreTokenizer

from seriesloom.llm import queries
from seriesloom.llm.token_counts import load_sentencepiece_vocabulary
from seriesloom.sources.exports import read_table
from tests.llm.support import collect_by_id
from tests.llm.test_simhash import fingerprint
from tests.llm.test_token_counts import count_tokens_greedy


@pytest.mark.parametrize(
    ("query", "truth", "is_right"),
    [
        (queries.quality_scores, "labels", "predicted = quality"),
        (queries.language_guesses, "documents", "lang_pred = lang"),
    ],
)
def test_held_out_accuracy(spark, data_root, query, truth, is_right):
    data_dir = str(data_root / "sf0.01")
    held_out_df = (
        query(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, truth), "doc_id")
    )
    assert held_out_df.selectExpr(f"avg(int({is_right}))").first()[0] > 0.98


@pytest.fixture(scope="module")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, small_dir):
    return {
        doc_id: doc.text
        for doc_id, doc in collect_by_id(
            read_table(spark, small_dir, "documents")
        ).items()
    }


class ArticleParser(HTMLParser):
    """Extract the lines of the ``article`` element, which holds the main text in the sample pages."""

    def __init__(self, html):
        super().__init__()
        self.lines = [""]
        self.feed(html.partition("<article>")[2].partition("</article>")[0])

    def handle_starttag(self, tag, attrs):
        if tag in ("h1", "p", "br"):
            self.lines.append("")

    def handle_data(self, data):
        self.lines[-1] += data


def test_page_main_text_matches_article_element(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    extracted = collect_by_id(queries.page_main_text(spark, data_dir), "page_id")
    for page in read_table(spark, data_dir, "pages").collect():
        text = "\n".join(
            " ".join(line.split())
            for line in ArticleParser(page.html).lines
            if line.strip()
        )
        assert tuple(extracted.pop(page.page_id))[1:4] == (page.url, text, len(text))
    assert not extracted


def test_fingerprints_are_hex_and_near_duplicates_share_component(
    spark, small_dir, texts
):
    components = collect_by_id(queries.simhash_components(spark, small_dir))
    fingerprints = {doc_id: fingerprint(text) % 2**64 for doc_id, text in texts.items()}
    assert {doc_id: row.fingerprint for doc_id, row in components.items()} == {
        n: f"{fingerprints[n]:016x}" for n in fingerprints
    }
    near_pairs = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    assert near_pairs and all(
        components[a].component_id == components[b].component_id <= a
        for a, b in near_pairs
    )


def test_packed_piece_checksums_match_tokenizer_ids(spark, small_dir, texts):
    tokenizer = Tokenizer.from_file(
        str(queries.resolve_tokenizer_path("word_bpe_49k.json"))
    )
    ids = {
        n: np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4")
        for n, text in texts.items()
    }
    pieces = queries.packed_pieces(spark, small_dir).collect()
    assert all(
        piece.ids_crc32 == zlib.crc32(ids[piece.doc_id][piece.start :][: piece.length])
        for piece in pieces
    )
    assert sum(piece.length for piece in pieces) == sum(map(len, ids.values()))


def test_word_piece_counts_match_greedy_reference(spark, small_dir, texts):
    vocabulary = set(
        load_sentencepiece_vocabulary(
            queries.resolve_tokenizer_path("piece_bpe_32k.model")
        )
    )
    counts = collect_by_id(queries.word_piece_counts(spark, small_dir))
    for doc_id, text in texts.items():
        tokens_per_word = [
            count_tokens_greedy(word, vocabulary)
            for word, _ in BertPreTokenizer().pre_tokenize_str(text)
        ]
        assert counts[doc_id][1:] == (
            len(tokens_per_word),
            sum(tokens_per_word) + tokens_per_word.count(0),
            tokens_per_word.count(0),
        )


def test_detects_all_documents_with_license_notices(spark, small_dir, texts):
    results = collect_by_id(queries.license_matches(spark, small_dir))
    keywords = ("licens", "all rights reserved", "public domain")
    expected_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(keyword in text.lower() for keyword in keywords)
    }
    assert (
        {doc_id for doc_id in texts if results[doc_id].notices} == expected_ids != set()
    )
