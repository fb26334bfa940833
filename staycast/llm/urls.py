"""URL filters: allow and block rules, then a weighted vocabulary.

Rules name a host and the beginning of a path. Where no rule fits, terms in
the address decide: one strict term is enough to block a page, soft terms
must add up. Terms count only as whole words, so "essex" holds no "sex", and
are found behind percent signs too.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.llm.automaton import build_automaton, whole_words

# Terms that mark a page as unwanted on their own.
STRICT_TERMS = ("adult", "casino", "escort", "gambling", "malware", "phishing", "porn", "sex", "spam", "viagra",
                "warez", "xxx")
# Terms that do so only together with others.
SOFT_TERMS = ("ads", "bet", "bets", "bonus", "cheap", "click", "clicks", "crack", "dating", "deal", "deals", "farm",
              "free", "jackpot", "loan", "loans", "pills", "poker", "popup", "promo", "track", "tracker", "win", "winner")
SOFT_NEEDED = 2


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` (allow or block) for a host with its subdomains, below a path."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def vocabulary_column(address: Column, strict: tuple[str, ...] = STRICT_TERMS, soft: tuple[str, ...] = SOFT_TERMS,
                      soft_needed: int = SOFT_NEEDED) -> Column:
    """``block`` or ``allow`` by the terms of an address."""
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton, firm = build_automaton({*strict, *soft}), set(strict)
        for addresses in batches:
            verdicts = []
            for value in addresses:
                terms = {term for _, _, term in whole_words(automaton, unquote(value.as_py() or "").lower())}
                verdicts.append("block" if terms & firm or len(terms) >= soft_needed else "allow")
            yield pa.array(verdicts, pa.string())

    judge.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(judge, "string")(address)


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...] = (), url_col: str = "url",
               keep: tuple[str, ...] = ("page_id",)) -> DataFrame:
    """Columns ``keep`` with ``host``, ``path``, ``rule`` and ``verdict`` of every url.

    Of the rules that fit, the one with the longest name decides; where none
    does, the terms of the whole url, query string and fragment included. A
    null url, or one without ``://``, has an empty host and path and fits no
    rule; a null url is allowed. Rules are a short policy list and become part of the query.
    """
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(F.col(url_col).cast("string"), F.lit(""))
    parts = pages.select(
        *keep, F.translate(F.regexp_extract(url, pattern, 1), string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        F.regexp_extract(url, pattern, 2).alias("path"), vocabulary_column(url).alias("verdict"))
    host, path = F.col("host"), F.col("path")
    rule, verdict = F.lit(None).cast("string"), F.col("verdict")
    for r in sorted(rules, key=lambda r: (len(r.name), r.name)):
        fits = ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path)
        rule = F.when(fits, F.lit(r.name)).otherwise(rule)
        verdict = F.when(fits, F.lit(r.verdict)).otherwise(verdict)
    return parts.select(*keep, "host", "path", rule.alias("rule"), verdict.alias("verdict"))
