"""License scanning with ordered signature rules.

Text is tokenized into words so that matching ignores punctuation, comment markers and line breaks.
A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A keyword
prefilter selects which signature regexes to run, so most texts skip regex matching entirely.

Overlapping detections are resolved in two steps. First, any match nested in a longer one is
suppressed: "GNU Lesser General Public License" does not count as the General Public License.
Remaining overlaps are resolved by highest priority, then signature order, then earliest position.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, array_max, array_sort, col, zeroifnull

from pumpledger.llm.batches import map_texts
from pumpledger.llm.license_signatures import SIGNATURES, Signature

_WORD_BYTES = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else ord(" ") for byte in range(0x100)
).lower()
_SCAN_SCHEMA = """struct<n_words:bigint,detections:array<struct<
    label:string,pattern:string,priority:int,start:bigint,end:bigint,suppressed:boolean>>>"""


class _Match(NamedTuple):
    start: int
    end: int
    rank: int


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``detections``, ``labels`` and ``score`` for each row.

    Detections are sorted by position and use zero-based, end-exclusive word offsets. Suppressed
    detections are flagged rather than dropped. ``labels`` holds the sorted, distinct labels of the
    unsuppressed detections, and ``score`` is their highest priority divided by 100. Null and empty
    texts have no words, no labels and a score of 0. Requires no shuffle and preserves duplicates.
    """
    scanner = _Scanner(signatures)
    scan = map_texts(
        col("text"), lambda texts: [scanner.scan(text) for text in texts], _SCAN_SCHEMA
    )
    unsuppressed = F.filter(
        "scan.detections", lambda detection: ~detection["suppressed"]
    )
    return docs.select("doc_id", scan.alias("scan")).select(
        "doc_id",
        "scan.*",
        array_sort(array_distinct(unsuppressed["label"])).alias("labels"),
        (zeroifnull(array_max(unsuppressed["priority"])) / 100).alias("score"),
    )


class _Scanner:
    def __init__(self, signatures: Sequence[Signature]):
        self._ranked = sorted(signatures, key=lambda signature: -signature.priority)
        self._compiled: dict[int, re.Pattern] = {}
        self._gates = defaultdict(list)
        for rank, signature in enumerate(self._ranked):
            for keyword in signature.keywords.encode().split():
                self._gates[keyword].append(rank)
        self._keywords = frozenset(self._gates)

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        words = text.translate(_WORD_BYTES).split()
        candidate_ranks = {
            rank
            for word in self._keywords.intersection(words)
            for rank in self._gates[word]
        }
        if not candidate_ranks:
            return len(words), []
        normalized_text = b" %b " % b" ".join(words)
        matches = [
            match
            for rank in candidate_ranks
            for match in self._matches(rank, normalized_text)
        ]
        matches.sort(key=lambda match: (match.start, -match.end, match.rank))
        unsuppressed = _select_unsuppressed_matches(matches, len(words))
        return len(words), [
            self._detection(match, match not in unsuppressed) for match in matches
        ]

    def _matches(self, rank: int, normalized_text: bytes) -> Iterator[_Match]:
        """Yield all word-aligned matches of a signature, including overlapping ones."""
        if rank not in self._compiled:
            self._compiled[rank] = re.compile(
                f" (?:{self._ranked[rank].pattern})(?= )".encode()
            )
        byte_offset = word_offset = 0
        while match := self._compiled[rank].search(normalized_text, byte_offset):
            word_offset += normalized_text.count(b" ", byte_offset, match.start())
            yield _Match(word_offset, word_offset + match[0].count(b" "), rank)
            byte_offset = match.start() + 1
            word_offset = word_offset + 1

    def _detection(self, match: _Match, suppressed: bool) -> tuple:
        signature = self._ranked[match.rank]
        return (
            signature.label,
            signature.pattern,
            signature.priority,
            match.start,
            match.end,
            suppressed,
        )


def _select_unsuppressed_matches(
    matches: Sequence[_Match], num_words: int
) -> set[_Match]:
    """Resolve overlaps. ``matches`` must be sorted by start, descending length, then rank."""
    outermost, max_end = [], 0
    for match in matches:
        if match.end > max_end:
            outermost.append(match)
            max_end = match.end
    unsuppressed = set()
    covered = bytearray(num_words)
    for match in sorted(outermost, key=lambda match: match.rank):
        if not any(covered[match.start : match.end]):
            covered[match.start : match.end] = b"\1" * (match.end - match.start)
            unsuppressed.add(match)
    return unsuppressed
