"""Clause-level toxicity scoring using five transducers composed into one weighted automaton.

A clause is represented as a sequence of word roles. The negation and reported speech transducers
flag the words in their scope. The insult and threat transducers match attacks and weight them using
those flags. The target transducer accepts only clauses containing an attack, and doubles the weight
of those directed at someone. A plain insult has weight 1, so "you are an idiot" scores 2,
"you are not an idiot" 0.3, and "she said idiot" 0.3.
"""

from __future__ import annotations

from enum import IntEnum
from functools import cache, reduce
from typing import NamedTuple

from fluvane.llm.transducers import Acceptor, Arc, Transducer


class Role(IntEnum):
    WORD = 0
    INSULT = 1
    VIOLENCE = 2
    INTENT = 3
    TARGET = 4
    NEGATOR = 5
    REPORTER = 6
    QUOTE = 7
    END = 8


# The grammar's function words and verbs in English, German, French and Spanish.
_ROLE_WORDS = {
    Role.VIOLENCE: "kill murder stab strangle shoot hurt töten umbringen erschießen erwürgen"
    " tuer étrangler poignarder matar mataré matarte apuñalar",
    Role.INTENT: "will i'll we'll gonna going shall should werde werden vais allons voy vamos",
    Role.TARGET: "you you're your yourself du dich dir euch tu toi vous tú usted eres",
    Role.NEGATOR: "not no never isn't aren't wasn't don't doesn't won't wouldn't"
    " nicht kein keine niemals pas jamais nunca",
    Role.REPORTER: "said says called calls wrote claimed quoted sagte nannte schrieb"
    " dit disait écrit dijo llamó escribió",
    Role.QUOTE: '"',
    Role.END: ".",
}
ROLE_OF_WORD = {
    word: role for role, words in _ROLE_WORDS.items() for word in words.split()
}

_SCOPE_WORDS = 3
_NEGATED, _REPORTED = 0.15, 0.3
_PILED_UP, _AIMED = 2.0, 2.0
_THREAT, _UNDECLARED = 1.5, 0.25


class Token(NamedTuple):
    """A word's role and the flags set on it by the transducers."""

    role: Role
    negated: bool = False
    reported: bool = False
    attack: bool = False

    @property
    def force(self) -> float:
        return (_NEGATED if self.negated else 1.0) * (
            _REPORTED if self.reported else 1.0
        )


def build_negation_transducer() -> Transducer:
    """Build a transducer that flags words after a negator. Its state counts words left in scope."""

    def transition(remaining: int, token: Token) -> Arc:
        if token.role is Role.NEGATOR:
            return Arc(_SCOPE_WORDS, token)
        return Arc(max(remaining - 1, 0), token._replace(negated=remaining > 0))

    return Transducer(0, transition)


def build_reported_speech_transducer() -> Transducer:
    """Build a transducer that flags quoted words and all words after a reporting verb."""

    def transition(state: tuple[bool, bool], token: Token) -> Arc:
        in_quotes, seen_reporter = state
        state = (
            in_quotes != (token.role is Role.QUOTE),
            seen_reporter or token.role is Role.REPORTER,
        )
        return Arc(state, token._replace(reported=in_quotes or seen_reporter))

    return Transducer((False, False), transition)


def build_insult_transducer() -> Transducer:
    """Build a transducer that scores the strongest insult, boosted if several have full weight."""

    def transition(weight: float, token: Token) -> Arc:
        if token.role is not Role.INSULT:
            return Arc(weight, token)
        weight = (
            _PILED_UP if min(weight, token.force) >= 1 else max(weight, token.force)
        )
        return Arc(weight, token._replace(attack=True))

    return Transducer(0.0, transition, lambda weight: weight or 1.0)


class _ThreatState(NamedTuple):
    """The threat transducer's state."""

    intent_left: int = 0
    last_violence: float = 0.0
    force: float = 0.0
    insulted: bool = False


def build_threat_transducer() -> Transducer:
    """Build a transducer that matches threats.

    A violent verb matches shortly after an intent word or, with less weight, right before a target.
    """

    def transition(state: _ThreatState, token: Token) -> Arc:
        violence_weight = token.force if token.role is Role.VIOLENCE else 0.0
        weight = violence_weight * _THREAT if state.intent_left else 0.0
        if token.role is Role.TARGET:
            weight = state.last_violence * _UNDECLARED
        next_state = _ThreatState(
            (
                _SCOPE_WORDS
                if token.role is Role.INTENT
                else max(state.intent_left - 1, 0)
            ),
            violence_weight,
            max(state.force, weight),
            state.insulted or token.attack,
        )
        return Arc(next_state, token._replace(attack=token.attack or weight > 0))

    def get_final_weight(state: _ThreatState) -> float:
        # A weak threat must not lower the weight of an insult in the same clause.
        return max(state.force, 1.0) if state.insulted else state.force

    return Transducer(_ThreatState(), transition, get_final_weight)


def build_target_transducer() -> Transducer:
    """Build a transducer that accepts only attacks. The first target word doubles the weight."""

    def transition(state: tuple[bool, bool], token: Token) -> Arc:
        seen_attack, seen_target = state
        is_target = token.role is Role.TARGET
        weight = _AIMED if is_target and not seen_target else 1.0
        return Arc(
            (seen_attack or token.attack, seen_target or is_target), token, weight
        )

    return Transducer((False, False), transition, lambda state: float(state[0]))


@cache
def clause_grammar() -> Acceptor:
    """Compose the five transducers into an acceptor over `Role` values."""
    cascade = (
        build_negation_transducer(),
        build_reported_speech_transducer(),
        build_insult_transducer(),
        build_threat_transducer(),
        build_target_transducer(),
    )
    return reduce(Transducer.compose, cascade).tabulate([Token(role) for role in Role])
