"""Detect licence notices using a positional inverted index of their rarest words.

The index maps the words with the highest inverse document frequency (IDF) across the notices to
(notice, position) postings. Each indexed word in a text votes for the start offset it implies for
that notice. Where enough votes agree, the surrounding words are checked for the notice's key
phrases and scored. The index is a literal in the query plan, so a scan needs no join or shuffle.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_join,
    concat,
    flatten,
    forall,
    get,
    greatest,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from shelflog.llm.columns import (
    PassthroughColumns,
    ascii_lower,
    nested_literal,
    let,
    text_or_empty,
)
from shelflog.llm.license_notices import NOTICES, Notice

# Matches runs of digits, lowercase letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_MIN_VOTES = 2
_WORDS_PER_INDEXED_WORD = 3
_WORDS_PER_INSERTION = 8
_TEMPLATES_SCHEMA = """array<struct<
    label: string, length: int, slack: int, votes: int, key_phrases: array<string>,
    words: array<struct<word: string, idf: double>>, idf: double>>"""


def scan_licenses(
    docs: DataFrame, notices: Sequence[Notice] = NOTICES, min_score: float = 0.7
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, an array of all matches in ``text`` ordered by position.

    Each match has a ``start`` (zero-based word offset), ``notice`` (index into ``notices``),
    ``label`` and ``score`` (the IDF-weighted fraction of the notice's words that were found).
    A notice without key phrases matches every exact occurrence of its word sequence, including
    overlapping ones. Other notices allow changed or inserted words, and match if they score at
    least ``min_score``.

    Matching ignores ASCII case and punctuation. Null or empty text yields no words and no matches.
    Each row is scanned independently and in full, so duplicate rows get identical results and
    other columns have no effect. Empty input returns an empty result.
    """
    index = _NoticeIndex(notices)

    def scan(words: Column) -> Column:
        matches = transform(
            index.alignments(words), lambda alignment: index.verify(words, alignment)
        )
        accepted = F.filter(matches, lambda match: match["score"] >= min_score)
        return struct(
            size(words).cast("long").alias("n_words"),
            sort_array(let(accepted, index.once_each)).alias("licenses"),
        )

    words = regexp_extract_all(ascii_lower(text_or_empty()), lit(WORD_PATTERN), 0)
    return PassthroughColumns(docs, "text").with_fields(let(words, scan))


class _NoticeIndex:
    """Match templates for the notices, with an inverted index of each notice's rarest words."""

    def __init__(self, notices: Sequence[Notice]):
        notice_words = [_tokenize(notice.wording) for notice in notices]
        if not notice_words or not all(notice_words):
            raise ValueError("there must be notices, and each must have a word")
        doc_freq = Counter(word for words in notice_words for word in set(words))
        idf = {
            word: math.log(1 + len(notices) / count) for word, count in doc_freq.items()
        }

        postings, templates = defaultdict(list), []
        for notice_idx, (notice, words) in enumerate(zip(notices, notice_words)):
            by_rarity = sorted(
                enumerate(words), key=lambda item: (-idf[item[1]], -len(item[1]))
            )
            indexed = by_rarity[
                : max(_MIN_VOTES, len(words) // _WORDS_PER_INDEXED_WORD)
            ]
            for position, word in indexed:
                postings[word].append({"notice": notice_idx, "position": position})
            templates.append(_build_template(notice, words, idf))
        self._rare_words = list(postings)
        self._postings = nested_literal(
            postings, "map<string, array<struct<notice:int, position:int>>>"
        )
        self._templates = nested_literal(templates, _TEMPLATES_SCHEMA)

    def alignments(self, words: Column) -> Column:
        """Return the (``notice``, ``start``) candidates with enough votes from indexed words."""

        def get_word_votes(word: Column, position: Column) -> Column:
            def build_vote(posting: Column) -> Column:
                start = position - posting["position"]
                return struct(posting["notice"].alias("notice"), start.alias("start"))

            return when(
                word.isin(self._rare_words), transform(self._postings[word], build_vote)
            )

        def select_candidates(votes: Column) -> Column:
            def starts_qualifying_run(vote: Column, idx: Column) -> Column:
                last_idx = idx + self._templates[vote["notice"]]["votes"] - 1
                return ~vote.eqNullSafe(get(votes, idx - 1)) & (
                    vote == get(votes, last_idx)
                )

            return F.filter(votes, starts_qualifying_run)

        word_votes = F.filter(
            transform(words, get_word_votes), lambda votes: votes.isNotNull()
        )
        return let(sort_array(flatten(word_votes)), select_candidates)

    def verify(self, words: Column, alignment: Column) -> Column:
        """Return the scored match at an alignment. The score is null if a key phrase is missing."""
        template = self._templates[alignment["notice"]]
        start = alignment["start"]
        window_start = greatest(start - template["slack"], lit(0))
        window_end = start + template["length"] + template["slack"]

        def score(passage: Column) -> Column:
            def add_missing_idf(acc: Column, entry: Column) -> Column:
                is_present = array_contains(passage, entry["word"])
                return when(is_present, acc).otherwise(acc + entry["idf"])

            padded = concat(lit(" "), array_join(passage, " "), lit(" "))
            has_phrases = forall(
                template["key_phrases"], lambda phrase: padded.contains(phrase)
            )
            missing_idf = aggregate(template["words"], lit(0.0), add_missing_idf)
            return when(has_phrases, 1 - missing_idf / template["idf"])

        return struct(
            greatest(start, lit(0)).cast("long").alias("start"),
            alignment["notice"].alias("notice"),
            template["label"].alias("label"),
            let(
                F.slice(words, window_start + 1, window_end - window_start), score
            ).alias("score"),
        )

    def once_each(self, matches: Column) -> Column:
        """Deduplicate matches where inserted words give one occurrence a second alignment."""

        def is_distinct(match: Column, idx: Column) -> Column:
            previous = get(matches, idx - 1)
            slack = self._templates[match["notice"]]["slack"]
            exceeds_slack = match["start"] - previous["start"] > slack
            return (
                previous.isNull()
                | (previous["notice"] != match["notice"])
                | exceeds_slack
            )

        return F.filter(matches, is_distinct)


def _build_template(notice: Notice, words: list[str], idf: dict[str, float]) -> dict:
    distinct_words = dict.fromkeys(words)
    phrases = notice.key_phrases or [notice.wording]
    return {
        "label": notice.label,
        "length": len(words),
        "slack": len(words) // _WORDS_PER_INSERTION if notice.key_phrases else 0,
        "votes": min(_MIN_VOTES, len(words)),
        "key_phrases": [f" {' '.join(_tokenize(phrase))} " for phrase in phrases],
        "words": [{"word": word, "idf": idf[word]} for word in distinct_words],
        "idf": sum(idf[word] for word in distinct_words),
    }


def _tokenize(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())
