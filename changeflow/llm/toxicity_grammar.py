"""A weighted grammar for detecting abusive clauses.

A lexicon assigns each word a role, and five composed transducers weight the roles in the context of
their clause. "You are an idiot" scores higher than "idiot", which scores higher than "she called
him an idiot" and "you are not an idiot". "Kill" only counts in a threat with a target.
"""

from collections.abc import Iterator, Mapping
from enum import IntEnum, auto
from functools import cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from changeflow.llm.arrays import lengths_to_offsets, concat_ranges
from changeflow.llm.transducers import Arc, Transducer


class Role(IntEnum):
    """A token's role in a clause. ``MENACE`` and ``ATTACK`` are emitted by the transducers."""

    OTHER = 0
    STOP = auto()
    QUOTE = auto()
    INSULT = auto()
    INTENSIFIER = auto()
    INTENT = auto()
    VIOLENCE = auto()
    TARGET = auto()
    NEGATION = auto()
    REPORT = auto()
    MENACE = auto()
    ATTACK = auto()


# Default English lexicon, keyed by role. Insults in any language can be learned from labels.
ENGLISH = {
    Role.STOP: ". ! ? ; ¶",
    Role.QUOTE: '" “ ” „ « »',
    Role.INSULT: (
        "asshole bastard bitch clown coward cretin disgusting dumb dumbass fool idiot idiotic "
        "idiots imbecile jerk loser losers moron moronic morons pathetic scum scumbag stupid trash "
        "vermin vile worthless"
    ),
    Role.INTENSIFIER: "absolute bloody complete damn fucking such total utter",
    Role.INTENT: "will shall gonna going i'll we'll should go",
    Role.VIOLENCE: "beat burn choke destroy hang hurt kill murder punch shoot stab strangle",
    Role.TARGET: "you you're your yourself yourselves",
    Role.NEGATION: "not never nobody isn't aren't wasn't weren't ain't don't won't wouldn't",
    Role.REPORT: "said says called calls wrote writes claimed quoted reported told shouted",
}


def _insult_transition(is_stressed: bool, role: int) -> Arc:
    """Emit ``ATTACK`` for an insult, with a higher weight after an intensifier."""
    if role == Role.INSULT:
        return Arc(False, Role.ATTACK, 1.5 if is_stressed else 1.0)
    return Arc(role == Role.INTENSIFIER, role)


def _threat_transition(reach: int, role: int) -> Arc:
    """Emit ``MENACE`` for a ``VIOLENCE`` token within three tokens after an ``INTENT`` token."""
    if role == Role.VIOLENCE and reach:
        return Arc(0, Role.MENACE)
    return Arc(_countdown(reach, role, Role.INTENT, 3), role)


def _target_transition(state: tuple[int, int], role: int) -> Arc:
    """Triple an attack's weight soon after "you"; emit ``ATTACK`` for "you" soon after a threat."""
    target_scope, threat_scope = state
    next_state = _countdown(target_scope, role, Role.TARGET, 5), _countdown(
        threat_scope, role, Role.MENACE, 3
    )
    if role == Role.TARGET and threat_scope:
        return Arc((next_state[0], 0), Role.ATTACK, 4.0)
    return Arc(next_state, role, 3.0 if role == Role.ATTACK and target_scope else 1.0)


def _negation_transition(reach: int, role: int) -> Arc:
    """Downweight an attack within four tokens after a negation."""
    weight = 0.1 if role == Role.ATTACK and reach else 1.0
    return Arc(_countdown(reach, role, Role.NEGATION, 4), role, weight)


def _reported_speech_transition(state: tuple[bool, bool], role: int) -> Arc:
    """Downweight an attack in reported speech: inside quotes or after a reporting verb."""
    is_reported, is_quoted = state
    weight = 0.2 if role == Role.ATTACK and (is_reported or is_quoted) else 1.0
    next_state = is_reported or role == Role.REPORT, is_quoted != (role == Role.QUOTE)
    return Arc(next_state, role, weight)


def _countdown(remaining: int, role: int, trigger: Role, scope_size: int) -> int:
    return scope_size if role == trigger else max(remaining - 1, 0)


@cache
def clause_transducer() -> Transducer:
    """Compose the rule cascade into one transducer. Its state resets for each clause."""
    cascade = [
        (_insult_transition, False),
        (_threat_transition, 0),
        (_target_transition, (0, 0)),
        (_negation_transition, 0),
        (_reported_speech_transition, (False, False)),
    ]
    return reduce(
        Transducer.compose, (Transducer.from_rule(*step, len(Role)) for step in cascade)
    )


class Grammar:
    """The clause transducer combined with a lexicon.

    Args:
        insults: Weights from 0 to 1 for additional insults or for those already in ``lexicon``.
        lexicon: Space-separated lowercase words, keyed by role.
    """

    def __init__(
        self,
        insults: Mapping[str, float] | None = None,
        lexicon: Mapping[Role, str] = ENGLISH,
    ) -> None:
        self.insults = dict(insults or {})
        roles = dict.fromkeys(self.insults, Role.INSULT)
        roles |= {
            word: role for role, words in lexicon.items() for word in words.split()
        }
        weights = [
            self.insults.get(w, 1.0) if roles[w] == Role.INSULT else 1.0 for w in roles
        ]
        self._words = pa.array(list(roles), pa.string())
        self._roles = np.array([*roles.values(), Role.OTHER], np.uint8)
        self._weights = np.array([*weights, 1.0])
        self._transducer = clause_transducer()

    def clauses(self, texts: pa.Array) -> pa.Array:
        """Return the (``clause``, ``weight``) of every clause containing an attack, per text."""
        vocabulary, tokens, offsets = tokenize(texts)
        lexicon_indices = (
            pc.index_in(vocabulary, self._words).fill_null(-1).to_numpy()[tokens]
        )
        roles = self._roles[lexicon_indices]
        matches: list[list[dict]] = [[] for _ in range(len(texts))]
        for text_idx, clause in _candidate_clauses(roles, offsets):
            outputs, factors = zip(
                *self._transducer.run(roles[clause].tolist()), strict=True
            )
            weights = factors * self._weights[lexicon_indices[clause]]
            if weight := weights[np.equal(outputs, Role.ATTACK)].sum():
                clause_text = " ".join(vocabulary.take(tokens[clause]).to_pylist())
                matches[text_idx].append({"clause": clause_text, "weight": weight})
        return pa.array(
            matches,
            pa.list_(pa.struct({"clause": pa.string(), "weight": pa.float64()})),
        )


def tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts into lowercase words, clause delimiters and quotes.

    Returns the vocabulary, flat token ids and per-text offsets. The regex only runs once per
    distinct whitespace-delimited token.
    """
    raw_tokens = pc.ascii_split_whitespace(pc.replace_substring(texts, "\n", " ¶ "))
    encoded = raw_tokens.flatten().dictionary_encode()
    normalized = pc.replace_substring(pc.utf8_lower(encoded.dictionary), "’", "'")
    normalized = pc.replace_substring_regex(
        normalized, r"""([.!?;¶"“”„«»])|[^\pL\pM\pN']""", r" \1 "
    )
    parts = pc.ascii_split_whitespace(normalized)
    words = pc.ascii_trim(parts.flatten(), "'")
    is_word = pc.binary_length(words).to_numpy() > 0
    vocabulary = words.filter(is_word).dictionary_encode()

    offsets = lengths_to_offsets(is_word)[parts.offsets.to_numpy()]
    raw_ids = encoded.indices.to_numpy()
    counts = np.diff(offsets)[raw_ids]
    tokens = vocabulary.indices.to_numpy()[concat_ranges(offsets[raw_ids], counts)]
    return (
        vocabulary.dictionary,
        tokens,
        lengths_to_offsets(counts)[raw_tokens.offsets.to_numpy()],
    )


def _candidate_clauses(
    roles: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[int, slice]]:
    """Return (text index, token slice) for each clause with an ``INSULT`` or ``VIOLENCE`` token.

    Only these clauses can contain an attack.
    """
    bounds = np.union1d(np.flatnonzero(roles == Role.STOP) + 1, offsets)
    triggers = np.flatnonzero((roles == Role.INSULT) | (roles == Role.VIOLENCE))
    clauses = np.unique(np.searchsorted(bounds, triggers, "right") - 1)
    text_indices = np.searchsorted(offsets, bounds[clauses], "right") - 1
    return zip(
        text_indices.tolist(),
        map(slice, bounds[clauses], bounds[clauses + 1]),
        strict=True,
    )
