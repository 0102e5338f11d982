"""A grammar for scoring abusive clauses, composed of six small weighted finite-state transducers.

Each transducer reads a clause's word tags in order and emits a tag and a weight for each. In the composition, each
consumes the previous one's output and the weights are multiplied. The last assigns weight 0 to tags that do not
complete a pattern, so a clause's score is its maximum match weight times the weight of its final arc.

| clause                         | weight |
| ------------------------------ | ------ |
| I will kill you                | 4      |
| you are an idiot               | 2      |
| what an idiot                  | 1      |
| they said you are an idiot     | 0.2    |
| you are not an idiot           | 0.1    |
| I will kill the process        | 0      |
| the sun will burn you          | 0      |
"""

from collections.abc import Callable, Hashable, Iterable, Sequence
from typing import NamedTuple

# Word tags. SPEAKER is "I" or "we", INTENT marks the speaker's future action, and FUTURE marks any future action.
WORD, ABUSE, INTENSIFIER, SPEAKER, FUTURE, INTENT, VIOLENCE, NEGATOR, SPEECH_VERB = (
    range(9)
)
# Second-person tags. OBJECT is a pronoun that may precede its verb, as in "dich töten".
TARGET, OBJECT = range(9, 11)
# Tags for delimiters within a clause and for the end of the clause.
QUOTE, PAUSE, CONTRAST, END = range(11, 15)
INPUT_TAGS = range(END + 1)
# Output tags that mark a completed pattern.
INSULT, THREAT = range(15, 17)

REPORTED_WEIGHT = 0.1
NEGATED_WEIGHT = 0.05
INTENSIFIED_WEIGHT = 1.5
THREAT_WEIGHT = 2.0
TARGETED_WEIGHT = 2.0
# Number of following words in the scope of a NEGATOR, INTENT or VIOLENCE tag.
WINDOW_WORDS = 4
# Number of words after "I" or "we" within which a verb is attributed to the speaker.
FIRST_PERSON_WINDOW_WORDS = 2

_BOUNDARY_TAGS = (PAUSE, CONTRAST, END)
_NO_THREAT = (frozenset(), 0)


class Transducer(NamedTuple):
    """A deterministic weighted transducer: ``step(state, tag)`` returns the next state, output tag and weight."""

    start: Hashable
    step: Callable[[Hashable, int], tuple[Hashable, int, float]]


def _step_first_person(words_left: int, tag: int) -> tuple[int, int, float]:
    """After a first-person pronoun, retag FUTURE as INTENT and SPEECH_VERB as WORD (it is not reported speech)."""
    if tag == SPEAKER:
        return FIRST_PERSON_WINDOW_WORDS, tag, 1.0
    if words_left and tag in (FUTURE, SPEECH_VERB):
        return 0, INTENT if tag == FUTURE else WORD, 1.0
    return 0 if tag in _BOUNDARY_TAGS else max(words_left - 1, 0), tag, 1.0


def _step_reported_speech(state: str, tag: int) -> tuple[str, int, float]:
    """Downweight reported speech: words inside quotation marks, or after a speech verb up to the next "but"."""
    if tag == QUOTE:
        return "own" if state == "quoted" else "quoted", tag, 1.0
    if tag in (SPEECH_VERB, CONTRAST) and state != "quoted":
        return "reported" if tag == SPEECH_VERB else "own", tag, 1.0
    return state, tag, 1.0 if state == "own" or tag == END else REPORTED_WEIGHT


def _step_negation(words_left: int, tag: int) -> tuple[int, int, float]:
    """Downweight the next few words after a negator, stopping at a comma or a "but"."""
    if tag in (NEGATOR, *_BOUNDARY_TAGS):
        return WINDOW_WORDS if tag == NEGATOR else 0, tag, 1.0
    return max(words_left - 1, 0), tag, NEGATED_WEIGHT if words_left else 1.0


def _step_insult(is_intensified: bool, tag: int) -> tuple[bool, int, float]:
    """Emit INSULT for an abusive word, with a higher weight after an intensifier or another abusive word."""
    if tag == ABUSE:
        return True, INSULT, INTENSIFIED_WEIGHT if is_intensified else 1.0
    return tag == INTENSIFIER, tag, 1.0


def _step_threat(
    state: tuple[frozenset, int], tag: int
) -> tuple[tuple[frozenset, int], int, float]:
    """Emit THREAT for an intent, a violent verb and a target close together. Only an OBJECT target may precede the verb."""
    matched_tags, words_left = state
    if tag == INTENT:
        matched_tags = matched_tags - {VIOLENCE} | {INTENT}
    elif tag == VIOLENCE and INTENT in matched_tags:
        matched_tags |= {VIOLENCE}
    elif tag == OBJECT or (tag == TARGET and VIOLENCE in matched_tags):
        matched_tags |= {TARGET}
    else:
        return (
            (
                (matched_tags, words_left - 1)
                if words_left > 1 and tag not in _BOUNDARY_TAGS
                else _NO_THREAT
            ),
            tag,
            1.0,
        )
    return (
        (_NO_THREAT, THREAT, THREAT_WEIGHT)
        if matched_tags == {INTENT, VIOLENCE, TARGET}
        else ((matched_tags, WINDOW_WORDS), tag, 1.0)
    )


def _step_target(is_targeted: bool, tag: int) -> tuple[bool, int, float]:
    """Assign weight 0 to non-matches, and boost the final weight if the clause addresses someone."""
    if tag == END:
        return False, tag, TARGETED_WEIGHT if is_targeted else 1.0
    return (
        is_targeted or tag in (TARGET, OBJECT, THREAT),
        tag,
        float(tag in (INSULT, THREAT)),
    )


TRANSDUCERS = (
    Transducer(0, _step_first_person),
    Transducer("own", _step_reported_speech),
    Transducer(0, _step_negation),
    Transducer(False, _step_insult),
    Transducer(_NO_THREAT, _step_threat),
    Transducer(False, _step_target),
)

Arcs = list[list[tuple[int, float]]]


def compose(transducers: Sequence[Transducer]) -> Arcs:
    """Compose transducers into a table of (next state, weight) by reachable state and input tag. State 0 is the start."""
    states = [tuple(transducer.start for transducer in transducers)]
    state_ids = {states[0]: 0}

    def build_arc(state: tuple, tag: int) -> tuple[int, float]:
        next_state, weight = (), 1.0
        for transducer, substate in zip(transducers, state, strict=True):
            substate, tag, factor = transducer.step(substate, tag)
            next_state = (*next_state, substate)
            weight = weight * factor
        if next_state not in state_ids:
            state_ids[next_state] = len(states)
            states.append(next_state)
        return state_ids[next_state], weight

    arcs = []
    while len(arcs) < len(states):
        arcs.append([build_arc(states[len(arcs)], tag) for tag in INPUT_TAGS])
    return arcs


def score_clause(grammar: Arcs, tags: Iterable[int]) -> float:
    """Score one clause by running a composed grammar over its tags."""
    state, max_weight = 0, 0.0
    for tag in tags:
        state, weight = grammar[state][tag]
        max_weight = max(max_weight, weight)
    return max_weight * grammar[state][END][1]
