"""Apply URL allowlists and blocklists using a trie of reversed host labels and path segments."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator, Sequence

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.batches import make_row_udf
from rollbook.sources.workspace import stage

ALLOW, BLOCK = "allow", "block"
NODES_PER_TRIE = 500_000

# A (verdict, rule) pair. A rule is a host plus a path prefix, e.g. "example.org/private/".
Entry = tuple[str, str]

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_USERINFO_AND_PORT = re.compile(r"^.*@|\.?(:[0-9]*)?\Z", re.DOTALL)
# Host labels and path segments cannot contain a slash, so they never collide with these trie keys.
_PATHS, _ENDINGS = "/paths", "/endings"
# Field order sets precedence: matches are compared field by field and the greatest is chosen.
_MATCH_SCHEMA = "as_written BOOLEAN, length INT, verdict STRING, rule STRING"


def with_url_verdicts(
    pages: DataFrame,
    entries: Iterable[Entry],
    url_col: str = "url",
    default: str = ALLOW,
    nodes_per_trie: int = NODES_PER_TRIE,
) -> DataFrame:
    """Add each URL's ``host``, ``path``, best-matching ``rule`` and ``verdict``.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The
    longest rule takes precedence, and ties resolve to ``block``. The host is everything between
    the first ``://`` and the path, with ASCII letters lowercased. If no rule matches, ``rule`` is
    null and the lookup is retried without userinfo, port and trailing dot, so these cannot bypass
    a block. If that also finds no match, the verdict is ``default``.

    A null URL, or one without ``://``, has an empty host and path. Every row is evaluated,
    including duplicates and URLs of any length. Existing columns with the same names as the added
    columns are overwritten. Empty input gives empty output.

    No shuffle is required. Each broadcast trie is capped at roughly ``nodes_per_trie`` nodes. A
    longer rule list is split across tries, and each extra trie adds one pass over the pages.
    """
    url = F.coalesce(pages[url_col].cast("string"), F.lit(""))
    host = F.regexp_extract(url, _HOST_AND_PATH, 1)
    pages = pages.withColumns(
        {
            "host": F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
            "path": F.regexp_extract(url, _HOST_AND_PATH, 2),
        }
    )
    tries = map(
        pages.sparkSession.sparkContext.broadcast, _build_tries(entries, nodes_per_trie)
    )
    pages = pages.withColumn("rule", _best_match_column(next(tries)))
    for trie in tries:
        pages = stage(pages, "url-verdicts").withColumn(
            "rule", F.greatest("rule", _best_match_column(trie))
        )
    return pages.withColumns(
        {
            "rule": F.expr("IF(rule.as_written, rule.rule, NULL)"),
            "verdict": F.coalesce("rule.verdict", F.lit(default)),
        }
    )


def _build_tries(entries: Iterable[Entry], nodes_per_trie: int) -> Iterator[dict]:
    trie, n_nodes = {}, 0
    for verdict, rule in entries:
        host, slash, path = rule.partition("/")
        if verdict not in (ALLOW, BLOCK) or not host:
            raise ValueError(f"not a verdict and a rule: {verdict!r}, {rule!r}")
        if n_nodes >= nodes_per_trie:
            yield trie
            trie, n_nodes = {}, 0
        host = host.encode().lower().decode()
        *segments, last_segment = (slash + path).split("/")
        node = trie
        for key in (
            *reversed(host.split(".")),
            _PATHS,
            *segments,
            _ENDINGS,
            len(last_segment),
        ):
            n_nodes += key not in node
            node = node.setdefault(key, {})
        match = (len(rule), verdict, host + slash + path)
        node[last_segment] = max(match, node.get(last_segment, match))
        n_nodes += 1
    yield trie


def _best_match_column(trie: Broadcast) -> Column:
    def find_best_match(path: str, host: str) -> tuple | None:
        if match := max(_matching_rules(trie.value, host, path), default=None):
            return True, *match
        hostname = _USERINFO_AND_PORT.sub("", host)
        if hostname != host and (
            match := max(_matching_rules(trie.value, hostname, path), default=None)
        ):
            return False, *match
        return None

    return make_row_udf(find_best_match, _MATCH_SCHEMA)("path", "host")


def _matching_rules(trie: dict, host: str, path: str) -> Iterator[tuple]:
    """Yield the matching rules. A rule may end mid-segment, so last segments are keyed by length."""
    segments = path.split("/")
    for host_node in _descend(trie, host.split(".")[::-1]):
        if _PATHS in host_node:
            for path_node, segment in zip(
                _descend(host_node[_PATHS], segments), segments, strict=False
            ):
                for length, rules_by_prefix in path_node.get(_ENDINGS, {}).items():
                    if match := rules_by_prefix.get(segment[:length]):
                        yield match


def _descend(node: dict, keys: Sequence[str]) -> Iterator[dict]:
    yield node
    for key in keys:
        if (node := node.get(key)) is None:
            return
        yield node
