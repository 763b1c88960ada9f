"""Extract the main text of web pages by diffing each against the nearest page on the same site.

Pages are sorted by host and path, and each is paired with the neighbor that has the closest URL. Their
lines are aligned by longest common subsequence (LCS), and the matching lines are removed as the site template.

Diffing alone has two failure modes: it keeps boilerplate that varies between pages, such as ads and
comments, and it removes sentences that two articles happen to share. Both are corrected wherever the
markup explicitly identifies a line's role.

Pages are deduplicated before pairing in :mod:`seriesloom.llm.page_pairs`, and a salted join propagates the
result to all duplicates. Pages are parsed twice, first for the line hashes and then for the lines themselves,
so the text is never materialized and is shuffled only once, in compressed form.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Sequence

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_remove, col, concat_ws, min_by, size, struct

from seriesloom.llm.execution import (
    add_kernel_columns,
    salted_join,
    collect_salts,
    valid_utf8_text,
)
from seriesloom.llm.html_lines import FURNITURE, PROSE, UNDECIDED, Line, extract_lines
from seriesloom.llm.page_pairs import PASSAGE_CHARS, pair_pages
from seriesloom.llm.url_filter import extract_host, extract_path

_PAGE_SIGNATURE_SCHEMA = "digest binary, hashes array<bigint>, sizes array<int>, passages array<bigint>, unmarked array<bigint>"


def extract_main_text(
    pages: DataFrame,
    *,
    use_markup: bool = True,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return one row per input row with its id, URL, ``text``, ``partner_id`` and ``n_shared_lines``.

    ``text`` holds the retained lines in page order, joined by newlines. Pages on a host with identical lines
    are deduplicated for pairing, keeping the first by URL. Versions of the same article are never paired,
    since the diff would remove the article itself. Two pages are versions if they have the same path, if one
    contains all lines of the other, or if they share over a third of either page's passages, excluding those
    found on every page of the host. The partner is the page just before or after the page's run of versions,
    whichever has the longer common URL prefix, with ties going to the earlier page.

    A page without a partner, such as one with a null URL or the only page on its host, is cleaned using
    markup only. Null or empty HTML produces empty text. Duplicate rows are preserved, ids may be null, other
    columns are ignored, and empty input returns an empty DataFrame. The input is read twice, so it must be
    deterministic.
    """
    sort_key = concat_ws(
        " ",
        extract_host(url_col),
        extract_path(url_col),
        valid_utf8_text(url_col),
        valid_utf8_text(id_col),
    )
    keyed_df = pages.select(
        col(id_col).alias("id"),
        col(url_col).alias("url"),
        sort_key,
        valid_utf8_text(html_col),
    )
    keyed_df = keyed_df.toDF("id", "url", "key", "html")
    input_cols = col("html"), col("key")

    signatures_df = add_kernel_columns(
        keyed_df,
        _PAGE_SIGNATURE_SCHEMA,
        _make_row_kernel(
            lambda html, key: _compute_page_signature(html, key, use_markup)
        ),
        *input_cols,
    )
    first_page = min_by(
        struct("key", "id", "hashes", "sizes", "passages", "unmarked"), "key"
    ).alias("first")
    deduplicated_df = (
        signatures_df.groupBy("digest")
        .agg(first_page, collect_salts("key"))
        .select("digest", "salts", "first.*")
    )
    paired_df = pair_pages(deduplicated_df, common_subsequence)

    serialize_kernel = _make_row_kernel(
        lambda html, key: _serialize_content(html, key, use_markup)
    )
    contents_df = add_kernel_columns(
        keyed_df,
        "digest binary, lines binary, prose binary",
        serialize_kernel,
        *input_cols,
    )
    joined_df = salted_join(contents_df, paired_df.hint("merge"), "digest", "key")
    cleaned_df = add_kernel_columns(
        joined_df,
        "text string",
        _make_row_kernel(_remove_shared_lines),
        *map(col, ("lines", "prose", "shared")),
    )
    return cleaned_df.select(
        col("id").alias(id_col),
        col("url").alias(url_col),
        "text",
        "partner_id",
        size(array_remove("shared", False)).alias("n_shared_lines"),
    )


def common_subsequence(own: Sequence[int], other: Sequence[int]) -> list[bool]:
    """Return a mask of the items of ``own`` in one LCS with ``other``, using linear space (Hirschberg, 1975)."""
    shared = [False] * len(own)
    stack = [(list(range(len(own))), list(other))]
    while stack:
        indices, items = stack.pop()
        # Match the common prefix and suffix first. Templates are found there, and often nothing else is left to align.
        for _ in range(2):
            indices, items = indices[::-1], items[::-1]
            while indices and items and own[indices[-1]] == items[-1]:
                shared[indices.pop()] = True
                items.pop()
        common_items = {own[i] for i in indices}.intersection(items)
        indices, items = [i for i in indices if own[i] in common_items], [
            item for item in items if item in common_items
        ]
        if len(indices) == 1:
            shared[indices[0]] = True
        elif indices:
            left, right = indices[: len(indices) // 2], indices[len(indices) // 2 :]
            forward_lengths = _lcs_lengths([own[i] for i in left], items)
            backward_lengths = _lcs_lengths(
                [own[i] for i in reversed(right)], items[::-1]
            )
            split = int(np.argmax(forward_lengths + backward_lengths[::-1]))
            stack += [(left, items[:split]), (right, items[split:])]
    return shared


def _lcs_lengths(own: list[int], other: list[int]) -> np.ndarray:
    """Return the LCS length of ``own`` with each prefix of ``other``."""
    items = np.array(other)
    lengths = np.zeros(len(other) + 1, np.int32)
    for item in own:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (items == item))
        )
    return lengths


def _make_row_kernel(row_fn: Callable[..., tuple]) -> Callable[..., Sequence]:
    """Wrap a row-wise function as a kernel for :func:`add_kernel_columns`."""
    return lambda *columns: list(
        zip(*map(row_fn, *(column.to_pylist() for column in columns)))
    )


def _page_digest(key: str, lines: Sequence[Line]) -> bytes:
    """Hash a page's host and lines into its deduplication key."""
    return xxhash.xxh3_128_digest(
        "\n".join([key.partition(" ")[0], *(text for text, _ in lines)]).encode()
    )


def _parse_lines(html: str, use_markup: bool) -> list[Line]:
    return (
        extract_lines(html)
        if use_markup
        else [Line(text, UNDECIDED) for text, _ in extract_lines(html)]
    )


def _compute_page_signature(
    html: str, key: str, use_markup: bool
) -> tuple[bytes, list[int], list[int], list[int], list[int]]:
    """Return a page's digest, line hashes, line lengths, passage hashes and unmarked passage hashes."""
    lines = _parse_lines(html, use_markup)
    hashes = [xxhash.xxh3_64_intdigest(text.encode()) >> 1 for text, _ in lines]
    long_lines = [
        (line_hash, role)
        for line_hash, (text, role) in zip(hashes, lines)
        if len(text) >= PASSAGE_CHARS
    ]
    passages = sorted(
        {line_hash for line_hash, role in long_lines if role != FURNITURE}
    )
    unmarked = sorted(
        {line_hash for line_hash, role in long_lines if role == UNDECIDED}
    )
    return (
        _page_digest(key, lines),
        hashes,
        [len(text) for text, _ in lines],
        passages,
        unmarked,
    )


def _serialize_content(
    html: str, key: str, use_markup: bool
) -> tuple[bytes, bytes, bytes]:
    """Return a page's digest, its compressed lines with boilerplate blanked out, and a per-line prose mask."""
    lines = _parse_lines(html, use_markup)
    joined = "\n".join("" if role == FURNITURE else text for text, role in lines)
    return (
        _page_digest(key, lines),
        zlib.compress(joined.encode(), 1),
        bytes(role == PROSE for _, role in lines),
    )


def _remove_shared_lines(lines: bytes, prose: bytes, shared: list[bool]) -> tuple[str]:
    """Return the page text without the lines shared with its partner, except those marked as prose."""
    flagged_lines = zip(zlib.decompress(lines).decode().split("\n"), prose, shared)
    return (
        "\n".join(
            line
            for line, is_prose, is_shared in flagged_lines
            if line and (is_prose or not is_shared)
        ),
    )
