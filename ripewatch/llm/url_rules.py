"""Allow and block lists for web addresses, matched in one trie."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RULE_CHARS = 50_000_000

VERDICT = "struct<host:string,path:string,rule:string,verdict:string>"

_HOST_END = re.compile(r"[/?#]")
_PATH_END = re.compile(r"[?#]")
_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    end = _HOST_END.search(rest)
    at = end.start() if end else len(rest)
    return rest[:at].translate(_LOWER), _PATH_END.split(rest[at:], maxsplit=1)[0]


class _Host:
    """A host label read from the right: its subdomains, and the rules for the host itself."""

    __slots__ = ("labels", "whole", "paths")

    def __init__(self) -> None:
        self.labels: dict[str, _Host] = {}
        self.whole: tuple[str, str] | None = None
        self.paths: _Path | None = None


class _Path:
    """A folder of a host: its subfolders, and rules by the start of the next segment."""

    __slots__ = ("folders", "starts", "longest")

    def __init__(self) -> None:
        self.folders: dict[str, _Path] = {}
        self.starts: dict[str, tuple[str, str]] = {}
        self.longest = 0


class RuleTrie:
    """Rules such as ``example.net/en/``, found by reversed host labels and path segments.

    A rule fits its host and all subdomains if the address's path starts with the rule's
    path.  The longest fitting rule wins, whether it allows or blocks; a rule on both lists
    allows.
    """

    def __init__(self, block: Iterable[str], allow: Iterable[str]) -> None:
        self.top = _Host()
        chars = 0
        for verdict, rules in (("block", block), ("allow", allow)):
            for rule in rules:
                chars += len(rule)
                if chars > MAX_RULE_CHARS:
                    raise ValueError(f"the rules exceed {MAX_RULE_CHARS} characters; "
                                     "split the lists and judge in several passes")
                self._add(rule, verdict)

    def _add(self, rule: str, verdict: str) -> None:
        name, slash, path = rule.partition("/")
        host = self.top
        for label in reversed(name.translate(_LOWER).split(".")):
            host = host.labels.setdefault(label, _Host())
        if not slash:
            host.whole = rule, verdict
            return
        host.paths = folder = host.paths or _Path()
        *folders, start = path.split("/")
        for segment in folders:
            folder = folder.folders.setdefault(segment, _Path())
        folder.starts[start] = rule, verdict
        folder.longest = max(folder.longest, len(start))

    def find(self, host: str, path: str) -> tuple[str, str] | None:
        """The longest fitting rule and its verdict."""
        best = None
        segments = path.split("/")[1:]
        node = self.top
        for label in reversed(host.split(".")):
            node = node.labels.get(label)
            if node is None:
                break
            for found in (node.whole, _deepest(node.paths, segments)):
                if found and (best is None or len(found[0]) >= len(best[0])):
                    best = found
        return best


def _deepest(folder: _Path | None, segments: list[str]) -> tuple[str, str] | None:
    found = None
    for segment in segments:
        if folder is None:
            break
        for end in range(min(len(segment), folder.longest), -1, -1) if folder.starts else ():
            if segment[:end] in folder.starts:
                found = folder.starts[segment[:end]]
                break
        folder = folder.folders.get(segment)
    return found


def url_verdicts(pages: DataFrame, url: Column | str, block: Iterable[str] = (),
                 allow: Iterable[str] = (), default: str = "allow",
                 into: str = "url_verdict") -> DataFrame:
    """``pages`` with a struct column ``into``: host, path, rule and verdict of each address.

    The trie is broadcast; ``MAX_RULE_CHARS`` bounds its size.  Where no rule fits, ``rule``
    is null and ``verdict`` is ``default``.  A null address, or one without ``://``, has an
    empty host and path and fits no rule.  Addresses count whole, and the work grows with their
    length.  A column named ``into`` is replaced; no pages give no rows.
    """
    rules = pages.sparkSession.sparkContext.broadcast(RuleTrie(block, allow))

    @F.pandas_udf(VERDICT)
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        trie = rules.value
        for urls in batches:
            parts = [split_url(u) for u in urls]
            found = [trie.find(*p) or (None, default) for p in parts]
            yield pd.DataFrame([(*p, *f) for p, f in zip(parts, found)],
                               columns=["host", "path", "rule", "verdict"], dtype=object)

    return pages.withColumn(into, judge(F.col(url) if isinstance(url, str) else url))
