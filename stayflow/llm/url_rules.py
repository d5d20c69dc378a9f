"""Judge page addresses: site rules first, then a weighted vocabulary.

A site rule names a host and the start of a path, such as ``example.org/news/``. It fits that
host and all its subdomains; of several fitting rules the longest one decides, and of
equally long ones the one with the longer host.

Where no rule fits, the words of the address decide. An Aho-Corasick automaton finds all terms of the
vocabulary in one pass over the lower-cased address, with its percent codes resolved. A term only
counts if no letter or digit touches it, so ``sex`` isn't found in ``essex``. A single strict term
blocks the page, and so do several different soft terms.

Defined results: an address that is null or has no ``://`` has an empty host and path, fits no rule and
is judged by its words alone (none for null); repeated rows are judged alike, each by itself; an
empty table gives an empty result; other columns aren't read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayflow.llm.text import map_batches

#: Terms that block a page by themselves.
STRICT = ("adult", "casino", "escort", "hentai", "malware", "phishing", "porn", "porno", "sex", "spam", "viagra", "xxx")
#: Terms that are harmless alone.
SOFT = ("ads", "bet", "bets", "bonus", "cheap", "click", "crack", "credit", "farm", "free", "jackpot", "keygen",
        "loan", "loans", "pills", "poker", "promo", "slots", "torrent", "track", "win", "winner")
ALLOW, BLOCK = "allow", "block"
JUDGED = "page_id long, host string, path string, rule string, verdict string, strict_terms int, soft_terms int"

AFTER_SCHEME = re.compile(r"([^/?#]*)([^?#]*)")
LOWER = {upper: upper + 32 for upper in range(65, 91)}


def host_and_path(url: str | None) -> tuple[str, str]:
    _, mark, rest = (url or "").partition("://")
    host, path = AFTER_SCHEME.match(rest).groups()
    return (host.translate(LOWER), path) if mark else ("", "")


class SiteRules:
    """Rules by host, so that an address is only compared with those of its own domains."""

    def __init__(self, verdicts: Mapping[str, str]) -> None:
        self.by_host: dict[str, list[tuple[str, str, str]]] = {}
        for rule, verdict in verdicts.items():
            host, slash, path = rule.partition("/")
            self.by_host.setdefault(host.translate(LOWER), []).append((slash + path, rule, verdict))

    def longest(self, host: str, path: str) -> tuple[str | None, str | None]:
        """The deciding rule and its verdict."""
        best, labels = (None, None), host.split(".")
        for i in range(len(labels)):
            for start, rule, verdict in self.by_host.get(".".join(labels[i:]), ()):
                if path.startswith(start) and len(rule) > len(best[0] or ""):
                    best = rule, verdict
        return best


def automaton(strict: Sequence[str], soft: Sequence[str]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for term in {*strict, *soft}:
        found.add_word(term.lower(), (term.lower(), term in strict))
    found.make_automaton()
    return found


def count_terms(terms: ahocorasick.Automaton, url: str | None) -> tuple[int, int]:
    """How many different strict and soft terms stand in the address."""
    text = unquote(url or "").lower()
    found = set()
    if len(terms):
        for end, (term, strict) in terms.iter(text):
            before, after = text[max(0, end - len(term)):end - len(term) + 1], text[end + 1:end + 2]
            if not before.isalnum() and not after.isalnum():
                found.add((term, strict))
    hits = sum(strict for _, strict in found)
    return hits, len(found) - hits


def judge_urls(pages: DataFrame, rules: Mapping[str, str], strict: Sequence[str] = STRICT, soft: Sequence[str] = SOFT,
               most_soft: int = 1) -> DataFrame:
    """Per page row: page_id, host, path, rule, verdict, strict_terms and soft_terms.

    ``rules`` maps each site rule to ``allow`` or ``block``; more than ``most_soft`` different soft terms block.
    """
    sites = SiteRules(rules)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = automaton(strict, soft)
        for batch in batches:
            rows = []
            for url in batch.column("url").to_pylist():
                host, path = host_and_path(url)
                rule, verdict = sites.longest(host, path)
                n_strict, n_soft = count_terms(terms, url)
                by_words = BLOCK if n_strict or n_soft > most_soft else ALLOW
                rows.append((host, path, rule, verdict or by_words, n_strict, n_soft))
            columns = list(zip(*rows, strict=True)) or [()] * 6
            types = [pa.string()] * 4 + [pa.int32()] * 2
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                names=["page_id", "host", "path", "rule", "verdict", "strict_terms", "soft_terms"])

    return map_batches(pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url")), judge, JUDGED)
