"""Allow or block URLs by the longest matching rule, using a trie of host labels and path segments."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, regexp_extract

from seriesloom.llm.execution import (
    MEGABYTE,
    add_kernel_columns,
    apply_in_blocks,
    lower_ascii,
    cache_per_worker,
    valid_utf8_text,
)

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def extract_host(url_col: str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased. Empty if absent."""
    return lower_ascii(
        regexp_extract(valid_utf8_text(url_col), _HOST_AND_PATH_PATTERN, 1)
    )


def extract_path(url_col: str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if absent."""
    return regexp_extract(valid_utf8_text(url_col), _HOST_AND_PATH_PATTERN, 2)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame | Iterable[Sequence[str | None]],
    *,
    default: str = ALLOW,
    url_col: str = "url",
    block_bytes: int = 8 * MEGABYTE,
) -> DataFrame:
    """Add or replace each URL's ``host``, ``path``, matched ``rule`` (the rule's host and path) and ``verdict``.

    A rule consists of a ``verdict``, ``host`` and ``path``. It matches URLs on that host or its subdomains whose
    path starts with the rule's path. The longest rule wins; ties go to the longer host and then to ``block``.
    Rules without a host or verdict are ignored, and a rule without a path matches every path.

    Unmatched URLs get a null rule and the ``default`` verdict. This includes null URLs and those without
    ``://``, whose host and path are empty. Rows are evaluated independently, so duplicates are preserved and there
    is no shuffle. Rules are broadcast in blocks of ``block_bytes``, and each block costs one pass over the rows.
    """
    _validate_verdict(default)

    def apply_rule_block(df: DataFrame, rule_block: list[tuple]) -> DataFrame:
        get_trie = cache_per_worker(pages.sparkSession, _RuleTrie, rule_block)

        def match_batch(*columns: pa.Array) -> Iterable[tuple]:
            return zip(
                *map(get_trie().decide, *(column.to_pylist() for column in columns))
            )

        input_cols = map(col, ("host", "path", "rule", "verdict"))
        return add_kernel_columns(
            df, "rule string, verdict string", match_batch, *input_cols
        )

    if isinstance(rules, DataFrame):
        rules = rules.select("verdict", "host", "path").toLocalIterator()
    url_parts = {"host": extract_host(url_col), "path": extract_path(url_col)}
    initial_df = pages.withColumns(
        {**url_parts, "rule": lit(None).cast("string"), "verdict": lit(default)}
    )
    return apply_in_blocks(
        initial_df, _iter_valid_rules(rules), block_bytes, apply_rule_block
    )


def _validate_verdict(verdict: str) -> None:
    if verdict not in (ALLOW, BLOCK):
        raise ValueError(f"a verdict is {ALLOW!r} or {BLOCK!r}, not {verdict!r}")


def _iter_valid_rules(
    rules: Iterable[Sequence[str | None]],
) -> Iterator[tuple[str, str, str]]:
    for verdict, host, path in rules:
        if verdict and host:
            _validate_verdict(verdict)
            if "/" in host or not (path or "/").startswith("/"):
                raise ValueError(
                    f"a rule's path starts at its first slash, unlike in {host!r}, {path!r}"
                )
            yield verdict, host.encode().lower().decode(), path or ""


class _RuleTrie:
    """A trie keyed by host labels in reverse order, then by path segments including their leading slash.

    A rule's last segment can match a prefix of a URL's segment. It is stored on the parent node along with
    its length, so a lookup checks only the prefix lengths used by that node's rules.
    """

    def __init__(self, rules: Iterable[tuple[str, str, str]]):
        self._edges: dict[tuple[int, str], int] = {}
        self._verdicts: dict[tuple[int, str], str] = {}
        self._ending_lengths: dict[int, tuple[int, ...]] = {}
        for verdict, host, path in rules:
            *segments, last_segment = _split_path(path) or [""]
            node = 0
            for edge_key in (*reversed(host.split(".")), *segments):
                node = self._edges.setdefault((node, edge_key), len(self._edges) + 1)
            self._ending_lengths[node] = tuple(
                {len(last_segment), *self._ending_lengths.get(node, ())}
            )
            if self._verdicts.get((node, last_segment)) != BLOCK:
                self._verdicts[node, last_segment] = verdict

    def decide(
        self, host: str, path: str, rule: str | None, verdict: str
    ) -> tuple[str | None, str]:
        """Return the highest-priority rule and verdict among this trie's matches and the current best match."""
        return max([(rule, verdict), *self._fitting(host, path)], key=_match_priority)

    def _fitting(self, host: str, path: str) -> Iterator[tuple[str, str]]:
        labels = host.split(".")
        segments = [*_split_path(path), ""]
        host_node = 0
        for label_idx in reversed(range(len(labels))):
            node = host_node = self._edges.get((host_node, labels[label_idx]))
            if node is None:
                return
            rule_prefix = ".".join(labels[label_idx:])
            for segment in segments:
                for length in self._ending_lengths.get(node, ()):
                    if verdict := self._verdicts.get((node, segment[:length])):
                        yield rule_prefix + segment[:length], verdict
                node = self._edges.get((node, segment))
                rule_prefix = rule_prefix + segment
                if node is None:
                    break


def _split_path(path: str) -> list[str]:
    return ["/" + segment for segment in path.split("/")[1:]]


def _match_priority(match: tuple[str | None, str]) -> tuple[int, int, bool]:
    rule, verdict = match
    return len(rule or ""), len((rule or "").partition("/")[0]), verdict == BLOCK
