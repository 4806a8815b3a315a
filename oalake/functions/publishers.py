"""Canonical publisher names from free-text publisher fields.

Two ordered rule sets exist.  The first matching rule wins.

* The *corpus* set (20 rules) is used for corpus-wide rollups.  Words match
  case-insensitively and must not touch an ASCII letter, digit or underscore.
  No match gives NULL.
* The *scrape* set (the first six rules) is used for publisher-page scrape
  statistics.  A word must not touch any Unicode letter, digit or underscore,
  "francis" is matched case-sensitively (so "Taylor & Francis" is not caught by
  the taylor-and-francis rule), and no match gives ``other``.

Word boundaries are spelled ``(^|[^W])word($|[^W])`` so the same pattern
means the same thing in Spark and in SQL engines without look-behind.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_WORD = "A-Za-z0-9_"
UNICODE_WORD = r"\p{L}\p{N}_"

# Corpus rules in order: (canonical name, alternatives); an alternative is a tuple of
# (phrase, case_sensitive, needs_end_boundary) terms that must all match.
CORPUS_RULES = [
    ("Elsevier", [[("elsevier", False, True)]]),
    ("Wiley", [[("wiley", False, True)]]),
    ("Springer", [[("springer", False, True)]]),
    ("Taylor & Francis", [[("informa", False, True)], [("taylor", False, True), ("francis", False, True)]]),
    ("OUP", [[("oxford university press", False, True)]]),
    ("SAGE", [[("sage publication", False, False)]]),
    ("MDPI AG", [[("MDPI", True, True)]]),
    ("IEEE", [[("institute of electrical and electronics engineers", False, True)], [("ieee", False, True)]]),
    ("American Chemical Society", [[("american chemical society", False, True)]]),
    ("IOP Publishing", [[("IOP Publishing", False, True)]]),
    ("Wolters Kluwer Health", [[("Wolters Kluwer Health", False, True)]]),
    ("Royal Society of Chemistry", [[("Royal Society of Chemistry", False, True)]]),
    ("Cambridge University Press", [[("Cambridge University Press", False, True)]]),
    ("Georg Thieme Verlag KG", [[("Georg Thieme", False, True)]]),
    ("Public Library of Science", [[("Public Library of Science", False, True)]]),
    ("BMJ Publishing", [[("BMJ Publishing", False, True)]]),
    ("Walter de Gruyter", [[("Walter de Gruyter", False, True)]]),
    ("SciELO", [[("SciELO", False, True)]]),
    ("Hindawi Limited", [[("Hindawi Limited", False, True)]]),
    ("EDP Sciences", [[("EDP Sciences", False, True)]]),
]

# Scrape rules: the first six corpus rules, with "francis" case-sensitive.
SCRAPE_RULES = [
    ("Elsevier", [[("elsevier", False, True)]]),
    ("Wiley", [[("wiley", False, True)]]),
    ("Springer", [[("springer", False, True)]]),
    ("Taylor & Francis", [[("informa", False, True)], [("taylor", False, True), ("francis", True, True)]]),
    ("OUP", [[("oxford university press", False, True)]]),
    ("SAGE", [[("sage publication", False, False)]]),
]


def word_pattern(phrase: str, case_sensitive: bool, end_boundary: bool, word_chars: str) -> str:
    flags = "" if case_sensitive else "(?i)"
    end = f"($|[^{word_chars}])" if end_boundary else ""
    return f"{flags}(^|[^{word_chars}]){phrase}{end}"


def _rule_matches(text: Column, alternatives, word_chars: str) -> Column:
    options = []
    for terms in alternatives:
        options.append(reduce(lambda a, b: a & b,
                              [text.rlike(word_pattern(p, cs, eb, word_chars)) for p, cs, eb in terms]))
    return reduce(lambda a, b: a | b, options)


def classify(text: Column, rules, word_chars: str, default=None) -> Column:
    """First matching rule's canonical name, else ``default``."""
    expr = None
    for name, alternatives in rules:
        cond = _rule_matches(text, alternatives, word_chars)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    fallback = F.lit(default).cast("string")
    return F.when(text.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(fallback))


def corpus_publisher(text: Column) -> Column:
    """Canonical name under the corpus rules, NULL if none matches."""
    return classify(text, CORPUS_RULES, ASCII_WORD)


def scrape_publisher(text: Column) -> Column:
    """Canonical name under the scrape rules, ``other`` if none matches (NULL stays NULL)."""
    return classify(text, SCRAPE_RULES, UNICODE_WORD, default="other")
