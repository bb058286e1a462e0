"""Lexicon-based toxicity scoring, adjusted for the context around each matched term."""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import islice, repeat
from typing import NamedTuple

import pyarrow as pa
import xxhash

from starcast.llm.kernels.buffers import to_object_array, split
from starcast.llm.kernels.levenshtein import TrieAutomaton

# Symbols count as letters only inside a word, where they may be used for obfuscation.
WORD_PATTERN = re.compile(r"[^\W_]+(?:[@$*!]+[^\W_]+)*")
LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")

QUOTATION_PATTERN = re.compile(
    r"""
    "[^"\n]{1,400}" | “[^”\n]{1,400}” | „[^“\n]{1,400}“ | «[^»\n]{1,400}» | ‘[^’\n]{1,400}’
    | (?<!\w)'[^'\n]{1,400}'(?!\w) | ^>.*
    """,
    re.VERBOSE | re.MULTILINE,
)
SENTENCE_END_PATTERN = re.compile(r"[.!?]\s|\n")

# Minimum term lengths at which one edit and two edits are allowed, respectively.
EDIT_LENGTH_THRESHOLDS = (5, 9)
CHARACTERS_PER_WORD = 24
TOKEN_CACHE_SIZE = 300_000
FINDINGS_PER_BATCH = 10_000

SHINGLE_WORDS = 5
N_MIN_HASHES = 4


@dataclass(frozen=True)
class Lexicon:
    """Maps each term to its probability (below 1) of making a text toxic, and to a multiplier applied per edit.

    ``innocent`` is an allowlist of words that resemble a term but are known to be harmless.
    """

    strength: Mapping[str, float]
    edit_factor: Mapping[str, float]
    innocent: frozenset[str] = frozenset()

    def __post_init__(self):
        if not all(0 <= probability < 1 for probability in self.strength.values()):
            raise ValueError("A term's strength must be at least 0 and below 1")
        if not all(0 <= factor <= 1 for factor in self.edit_factor.values()):
            raise ValueError("A term's edit factor must lie between 0 and 1")

    def automaton(self) -> TrieAutomaton:
        return TrieAutomaton(
            {
                term: bisect_right(EDIT_LENGTH_THRESHOLDS, len(term))
                for term in self.strength
            }
        )


@dataclass(frozen=True)
class ContextWeights:
    """Log-odds adjustments based on the ``window`` words on either side of a term, within the same sentence.

    A term that is quoted or near a reporting word counts as a mention rather than a use. An unquoted term near a
    word such as "you" counts as targeted. Matches are aggregated only within a span of ``passage`` words,
    so that a few weak matches far apart do not flag a long text.
    """

    window: int = 6
    passage: int = 600
    quoted: float = -3.2
    reported: float = -2.0
    addressed: float = 1.5
    reporting_words: frozenset[str] = frozenset(
        "called calling insult means phrase quote quoted reported said says slur term terms word words wrote".split()
    )
    addressing_words: frozenset[str] = frozenset(
        "you your yours yourself yourselves".split()
    )

    def shift(self, text: str, start: int, stop: int, quoted: bool) -> float:
        window_chars = self.window * CHARACTERS_PER_WORD
        before = WORD_PATTERN.findall(
            SENTENCE_END_PATTERN.split(text[max(start - window_chars, 0) : start])[-1]
        )
        after = WORD_PATTERN.findall(
            SENTENCE_END_PATTERN.split(text[stop : stop + window_chars], maxsplit=1)[0]
        )
        context_words = before[-self.window :] + after[: self.window]
        reported = not self.reporting_words.isdisjoint(context_words)
        addressed = not (quoted or self.addressing_words.isdisjoint(context_words))
        return (
            quoted * self.quoted + reported * self.reported + addressed * self.addressed
        )


class TermMatch(NamedTuple):
    """A word's best-matching term and the probability that the word is abusive, ignoring context."""

    chance: float
    term: str
    edits: int


class Finding(NamedTuple):
    """A term match at word index ``place``, with the context-adjusted ``odds`` that it is abusive."""

    place: int
    start: int
    stop: int
    word: str
    term: str
    edits: int
    quoted: bool
    odds: float


def _lower_preserving_offsets(text: str) -> str:
    """Lowercase the text, preserving offsets. Only the dotted capital I would otherwise expand to two characters."""
    return text.replace("İ", "i").lower()


def _extract_text_features(text: str) -> dict:
    words = WORD_PATTERN.findall(_lower_preserving_offsets(text))
    shingles = [
        " ".join(words[i : i + SHINGLE_WORDS])
        for i in range(max(len(words) - SHINGLE_WORDS, 0) + 1)
    ]
    return {
        "words": sorted(set(" ".join(set(words)).translate(LEETSPEAK_TABLE).split())),
        "min_hashes": [
            min(map(xxhash.xxh3_64_intdigest, shingles, repeat(seed))) >> 1
            for seed in range(N_MIN_HASHES)
        ],
    }


def extract_features(texts: pa.Array) -> pa.Array:
    """Return each text's distinct normalized ``words``, and its ``min_hashes`` for near-duplicate detection."""
    dtype = pa.struct(
        {"words": pa.list_(pa.string()), "min_hashes": pa.list_(pa.int64())}
    )
    return pa.chunked_array(
        [pa.array([_extract_text_features(text.as_py())], dtype) for text in texts],
        dtype,
    ).combine_chunks()


def find_similar_terms(words: pa.Array, automaton: TrieAutomaton) -> pa.Array:
    """Return each word's fuzzy-matched terms and prefix-matched stems, excluding the word itself."""
    terms = [
        [term for term, _ in automaton.matches(word) if term != word]
        for word in to_object_array(words)
    ]
    return pa.array(terms, pa.list_(pa.string()))


class Scorer:
    def __init__(self, lexicon: Lexicon, context: ContextWeights):
        self.lexicon = lexicon
        self.context = context
        self.automaton = lexicon.automaton()
        self.harmless: set[str] = set()

    def _hit(self, word: str) -> TermMatch | None:
        if word.isdigit():
            return None
        word, lexicon = word.translate(LEETSPEAK_TABLE), self.lexicon
        hits = [
            TermMatch(
                lexicon.strength[term] * lexicon.edit_factor[term] ** edits, term, edits
            )
            for term, edits in self.automaton.matches(word)
            if term == word or word not in lexicon.innocent
        ]
        return max(hits) if hits else None

    def _hits(self, text: str) -> dict[str, TermMatch]:
        """Map each matching word to its best match. Most tokens are cached as harmless and skip the automaton."""
        if len(self.harmless) > TOKEN_CACHE_SIZE:
            self.harmless.clear()
        hits = {}
        for token in set(split(text)) - self.harmless:
            if token_hits := {
                word: hit
                for word in WORD_PATTERN.findall(token)
                if (hit := self._hit(word))
            }:
                hits.update(token_hits)
            else:
                self.harmless.add(token)
        return hits

    def findings(self, text: str) -> Iterator[Finding]:
        text = _lower_preserving_offsets(text)
        if not (hits := self._hits(text)):
            return
        quote_offsets = [
            offset
            for quotation in QUOTATION_PATTERN.finditer(text)
            for offset in quotation.span()
        ]
        for word_index, match in enumerate(WORD_PATTERN.finditer(text)):
            if hit := hits.get(match[0]):
                quoted = bisect_right(quote_offsets, match.start()) % 2 == 1
                odds = (
                    hit.chance
                    / (1 - hit.chance)
                    * math.exp(self.context.shift(text, *match.span(), quoted))
                )
                yield Finding(
                    word_index,
                    *match.span(),
                    match[0],
                    hit.term,
                    hit.edits,
                    quoted,
                    odds,
                )

    def score(self, text: str) -> float:
        """Return the probability that any word is abusive in the highest-scoring passage. Passages overlap by 50%.

        Each distinct word counts once, at its highest odds, and all quoted words together count as one.
        """
        passages: dict[int, dict[str | None, float]] = defaultdict(dict)
        for finding in self.findings(text):
            word = None if finding.quoted else finding.word
            passage_index = 2 * finding.place // self.context.passage
            for max_odds in (passages[passage_index], passages[passage_index + 1]):
                max_odds[word] = max(max_odds.get(word, 0.0), finding.odds)
        clean_probs = (
            math.prod(1 / (1 + odds) for odds in max_odds.values())
            for max_odds in passages.values()
        )
        return 1 - min(clean_probs, default=1.0)


def iter_finding_batches(
    batches: Iterator[pa.RecordBatch], scorer: Scorer, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield one row per ``Finding``, prefixed with its ``doc_id``, in batches of at most ``FINDINGS_PER_BATCH``."""
    rows = (
        (doc_id.as_py(), *finding)
        for batch in batches
        for doc_id, text in zip(batch["doc_id"], batch["text"])
        for finding in scorer.findings(text.as_py())
    )
    while chunk := list(islice(rows, FINDINGS_PER_BATCH)):
        yield pa.record_batch(list(map(list, zip(*chunk))), schema=schema)


def scores(
    texts: pa.Array, lexicon: Lexicon, context: ContextWeights, worker_cache: dict
) -> pa.Array:
    """Return each text's toxicity score. The broadcast ``worker_cache`` keeps the scorer across tasks."""
    if "scorer" not in worker_cache:
        worker_cache["scorer"] = Scorer(lexicon, context)
    return pa.array(
        [worker_cache["scorer"].score(text.as_py()) for text in texts], pa.float64()
    )
