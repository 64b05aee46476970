"""Credential detection and redaction using one deterministic finite automaton (DFA) for all rules.

The DFA scans each text once in reverse, marking every byte at which a match for any rule starts.
Only those few candidates are then scanned forwards to find where they end. The cost of the reverse
pass is independent of the number of rules, and there is no backtracking.
"""

from collections.abc import Iterator, Sequence
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from changeflow.llm.arrays import flat_bytes
from changeflow.llm.automata import SEPARATOR, compile_patterns
from changeflow.llm.corpus import text_or_empty
from changeflow.llm.tasks import apply_text_udf

PLACEHOLDER = "[REDACTED]"


class Rule(NamedTuple):
    """A secret detection rule: a ``value`` pattern with an optional ``lead`` prefix pattern.

    Matches are leftmost-longest, non-overlapping and include the prefix. A match whose value is
    shorter than ``min_bytes`` is discarded but still consumes its input.
    """

    kind: str
    value: str
    min_bytes: int = 1
    lead: str = ""


BASE_RULES = (
    Rule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        min_bytes=6,
        lead=r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_bytes=20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# The published formats of common tokens and keys.
FORMAT_RULES = (
    Rule("github", r"gh[pousr]_[A-Za-z0-9]+", min_bytes=40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", min_bytes=20),
    Rule("stripe", r"[sr]k_live_[A-Za-z0-9]+", min_bytes=24),
    Rule("google", r"AIza[A-Za-z0-9_-]+", min_bytes=39),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", min_bytes=30),
    Rule("bearer", r"[A-Za-z0-9+/_.=-]+", min_bytes=24, lead=r"Bearer\x20+"),
    Rule(
        "url_password",
        r"[A-Za-z0-9+_.=%!-]+@",
        min_bytes=4,
        lead=r"://[A-Za-z0-9_.-]+:",
    ),
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*(-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
)
RULES = BASE_RULES + FORMAT_RULES


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add or replace the ``secrets`` column, an array of (``kind``, ``start``, ``end``) spans.

    Offsets are in code points, and ``end`` is exclusive. Spans are ordered by start and then by
    rule; spans from different rules may overlap. Every row is scanned, and null text has no spans.
    """
    sql_type = "array<struct<kind: string, start: int, end: int>>"
    return docs.withColumn(
        "secrets", apply_text_udf(text_or_empty(), scanner(*rules).spans, sql_type)
    )


def redact_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Replace each run of overlapping secrets in ``text`` with a placeholder, preserving nulls."""
    redact = partial(scanner(*rules).redact, placeholder=placeholder)
    return docs.withColumn(
        "text", coalesce(apply_text_udf(text_or_empty(), redact, "string"), "text")
    )


class SecretScanner:
    """Finds and redacts secrets using a compiled set of rules."""

    def __init__(self, rules: Sequence[Rule]) -> None:
        self._rules = rules
        self._leads = [compile_patterns([[rule.lead]]) for rule in rules]
        self._matches = [compile_patterns([[rule.lead, rule.value]]) for rule in rules]
        if any(dfa.accepts[dfa.start] for dfa in self._matches):
            raise ValueError("a rule must not match the empty text")
        patterns = [[rule.lead, rule.value] for rule in rules]
        self.combined = compile_patterns(patterns, anywhere=True, backwards=True)

    def spans(self, texts: pa.Array) -> pa.ListArray:
        """Return the spans of the secrets found in each text."""
        data, offsets = flat_bytes(texts)
        data = np.insert(data, offsets[1:], SEPARATOR)
        offsets = offsets + np.arange(len(offsets))
        matches = np.array(sorted(self._scan(data)), np.int64).reshape(-1, 3)
        start, rule_idx, end = matches.T
        continuation_offsets = np.flatnonzero((data & 0xC0) == 0x80)

        def to_code_points(byte_offsets: np.ndarray) -> np.ndarray:
            return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

        text_start = to_code_points(
            offsets[np.searchsorted(offsets, start, "right") - 1]
        )
        kinds = pa.array([rule.kind for rule in self._rules]).take(rule_idx)
        spans = pa.StructArray.from_arrays(
            [
                kinds,
                to_code_points(start) - text_start,
                to_code_points(end) - text_start,
            ],
            ["kind", "start", "end"],
        )
        return pa.ListArray.from_arrays(np.searchsorted(start, offsets), spans)

    def redact(self, texts: pa.Array, placeholder: str) -> pa.Array:
        """Return each text with its secrets redacted, or null if it contains none."""
        results: list[str | None] = []
        for text_idx, spans in enumerate(self.spans(texts).to_pylist()):
            text = texts[text_idx].as_py() if spans else ""
            parts = []
            max_end = 0
            for span in spans:
                if span["start"] > max_end or not parts:
                    parts.append(text[max_end : span["start"]])
                max_end = max(max_end, span["end"])
            results.append(
                placeholder.join([*parts, text[max_end:]]) if spans else None
            )
        return pa.array(results, pa.string())

    def _scan(self, data: np.ndarray) -> Iterator[tuple[int, int, int]]:
        states = self.combined.states(data[::-1])[::-1]
        starts = np.flatnonzero((self.combined.accepts != 0)[states])
        rule_masks = self.combined.accepts[states[starts]]
        view = memoryview(data)
        for rule_idx, rule in enumerate(self._rules):
            end = 0
            for start in starts[(rule_masks >> rule_idx) & 1 == 1].tolist():
                if start >= end:
                    end = self._matches[rule_idx].longest_match(view, start)
                    if (
                        end - self._leads[rule_idx].longest_match(view[:end], start)
                        >= rule.min_bytes
                    ):
                        yield start, rule_idx, end


@cache
def scanner(*rules: Rule) -> SecretScanner:
    """Return a cached scanner for the given rules, compiling it on first use."""
    return SecretScanner(rules)
