"""A trigram inverted index for finding candidate documents for a regular expression search.

See Cox, "Regular Expression Matching with a Trigram Index", 2012. Texts and patterns are normalized the same way: A-Z
is lowercased and every non-ASCII character becomes one placeholder, so a trigram is three bytes. Posting lists are
stored as 64-bit bitmaps, one per block of 64 ids, so intersection and union are bitwise operations.
"""

from __future__ import annotations

import re
import warnings
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.logic import bit_mask

_PLACEHOLDER = "\x7f"
_CHUNK_BYTES = 4096
# Maximum number of literal strings that a run of pattern nodes is expanded into.
_MAX_EXPANSIONS = 16
# Syntax that Java and Python parse differently: \v, octal escapes, Unicode case folding and comments.
_UNSUPPORTED_SYNTAX = re.compile(r"\\[v0-9]|\(\?[a-zA-Z-]*[uUx]")
_NESTED_CLASS = re.compile(r"\[[^\]]*(?:\[|&&)")


@dataclass(frozen=True)
class TrigramQuery:
    """A boolean query over a text's trigrams: the AND or the OR of its ``terms``. An empty AND matches everything."""

    needs_all: bool
    terms: frozenset[TrigramQuery | str]

    def trigrams(self) -> set[str]:
        """Return every trigram referenced by the query."""
        return {
            trigram
            for term in self.terms
            for trigram in ([term] if isinstance(term, str) else term.trigrams())
        }

    def evaluate(self, postings: Column) -> Column:
        """Return the bitmap of matching documents in a block, given the block's trigram-to-bitmap map."""
        empty_bitmap = F.lit(0).cast("long")
        bitmaps = [
            (
                F.coalesce(postings[term], empty_bitmap)
                if isinstance(term, str)
                else term.evaluate(postings)
            )
            for term in sorted(self.terms, key=repr)
        ]
        return reduce(
            lambda a, b: a.bitwiseAND(b) if self.needs_all else a.bitwiseOR(b), bitmaps
        )


MATCH_ALL = TrigramQuery(True, frozenset())


def _all_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    return TrigramQuery(
        True,
        frozenset(
            term
            for query in queries
            for term in (query.terms if query.needs_all else [query])
        ),
    )


def _any_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    branches = frozenset(queries)
    return (
        MATCH_ALL
        if MATCH_ALL in branches
        else (
            TrigramQuery(False, branches) if len(branches) > 1 else next(iter(branches))
        )
    )


def _contains_any_query(literals: Iterable[str]) -> TrigramQuery:
    return _any_of(
        TrigramQuery(True, frozenset(text[i : i + 3] for i in range(len(text) - 2)))
        for text in literals
    )


def _expand_literals(node: tuple) -> set[str] | None:
    """Return all normalized strings that a pattern node matches, or None if they are too many or unknown."""
    match node:
        case syntax.LITERAL, code_point:
            return {chr(code_point).lower() if code_point < 0x80 else _PLACEHOLDER}
        case syntax.IN, members if all(
            opcode is syntax.LITERAL for opcode, _ in members
        ):
            return set().union(*map(_expand_literals, members))
    return None


def _inner_query(node: tuple) -> TrigramQuery:
    match node:
        case syntax.SUBPATTERN, (*_, subpattern):
            return _sequence_query(subpattern)
        case syntax.BRANCH, (_, branches):
            return _any_of(map(_sequence_query, branches))
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT, (
            min_repeats,
            _,
            subpattern,
        ):
            return _sequence_query([*subpattern] * min(min_repeats, 3))
    return MATCH_ALL


def _sequence_query(nodes: Iterable[tuple]) -> TrigramQuery:
    required, prefixes = [], {""}
    for node in nodes:
        literals = _expand_literals(node)
        if literals and len(prefixes) * len(literals) <= _MAX_EXPANSIONS:
            prefixes = {prefix + literal for prefix in prefixes for literal in literals}
        else:
            required += [_contains_any_query(prefixes), _inner_query(node)]
            prefixes = literals or {""}
    return _all_of([*required, _contains_any_query(prefixes)])


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a trigram query satisfied by every text that contains a match for the Java regex.

    Returns ``MATCH_ALL`` if no trigram is required, or if Python's ``re`` and Java parse the syntax differently.
    """
    if _UNSUPPORTED_SYNTAX.search(pattern) or _NESTED_CLASS.search(
        re.sub(r"\\.", "", pattern)
    ):
        return MATCH_ALL
    try:
        with warnings.catch_warnings(action="error"):
            return _sequence_query(syntax.parse(pattern))
    except (re.error, FutureWarning):
        return MATCH_ALL


def _index_doc_id() -> Column:
    """Return ``doc_id`` with nulls mapped to 0. Id collisions can only add false positives."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(0))


def build_trigram_index(documents: DataFrame) -> DataFrame:
    """Build posting lists for all texts: ``trigram``, ``block`` (``doc_id`` div 64) and ``documents`` (an id bitmap).

    Persist the index to search a corpus repeatedly. Otherwise only the postings that a search reads are computed,
    because Spark pushes the search's ``trigram`` filter down below the aggregation.
    """
    normalized = F.lower(F.regexp_replace("text", r"[^\x00-\x7f]", _PLACEHOLDER)).cast(
        "binary"
    )
    data, start = F.col("data"), F.col("start")

    def explode_offsets(step: int) -> Column:
        return F.explode(
            F.sequence(F.lit(1), F.greatest(F.length(data) - 2, F.lit(1)), F.lit(step))
        )

    chunks = documents.select(
        _index_doc_id().alias("id"), normalized.alias("data")
    ).withColumn("start", explode_offsets(_CHUNK_BYTES))
    chunks = chunks.select(
        "id", F.substring(data, start, _CHUNK_BYTES + 2).alias("data")
    )
    trigram = F.substring(data, start, 3).cast("string")
    block = F.shiftright("id", 6)
    grouped = chunks.withColumn("start", explode_offsets(1)).groupBy(
        trigram.alias("trigram"), block.alias("block")
    )
    return grouped.agg(F.bit_or(bit_mask(F.col("id"))).alias("documents"))


def with_candidates(
    documents: DataFrame,
    index: DataFrame,
    queries: Sequence[TrigramQuery],
    max_words: int,
) -> DataFrame:
    """Add a ``candidate`` array with one flag per query, false only if the document definitely does not match.

    The result bitmaps are broadcast to avoid shuffling the texts. To bound the broadcast size, they are bucketed into
    ``max_words`` 64-bit words; blocks in the same bucket have their candidates ORed together.
    """
    indexable = [query for query in queries if query != MATCH_ALL]
    flags = {MATCH_ALL: F.lit(True)}
    if indexable:
        num_slots = F.lit(max(max_words // len(indexable), 1))
        filtered_index = index.filter(
            F.col("trigram").isin(sorted(_all_of(indexable).trigrams()))
        )
        postings = F.map_from_entries(
            F.collect_list(F.struct("trigram", "documents"))
        ).alias("postings")
        bitmaps = F.array(*(query.evaluate(F.col("postings")) for query in indexable))
        blocks = (
            filtered_index.groupBy("block")
            .agg(postings)
            .select("block", F.posexplode(bitmaps))
            .filter(F.col("col") != 0)
        )
        merged_bitmaps = (
            F.bit_or(F.when(F.col("pos") == i, F.col("col")))
            for i in range(len(indexable))
        )
        slot_bitmaps = blocks.groupBy(F.pmod("block", num_slots).alias("_slot")).agg(
            F.array(*merged_bitmaps).alias("_met")
        )
        join_condition = F.pmod(F.shiftright(_index_doc_id(), 6), num_slots) == F.col(
            "_slot"
        )
        documents = documents.join(F.broadcast(slot_bitmaps), join_condition, "left")
        for i, query in enumerate(indexable):
            flags[query] = F.coalesce(
                F.col("_met")[i].bitwiseAND(bit_mask(_index_doc_id())) != 0,
                F.lit(False),
            )
    return documents.withColumn("candidate", F.array(*map(flags.get, queries))).drop(
        "_slot", "_met"
    )
