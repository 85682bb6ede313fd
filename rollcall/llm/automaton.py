"""Compile byte-level regular expressions into a single minimal deterministic finite automaton (DFA).

Supports literals, character classes, ``.``, groups, alternation, greedy quantifiers and ``(?i:...)``.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from re import _parser

import numpy as np

# This byte never occurs in UTF-8 and no pattern matches it, so it prevents matches from spanning texts.
SEPARATOR = b"\xff"

MAX_PATTERNS = 63
MAX_STATES = 50_000

_LANE_BYTES = 256
_ANY_BYTE = frozenset(range(256)) - set(SEPARATOR)
_CATEGORIES = {"DIGIT": rb"\d", "SPACE": rb"\s", "WORD": rb"\w"}


@dataclass(frozen=True)
class Automaton:
    """A DFA with start state 0. The next state is ``transitions[state, byte_class[byte]]``.

    Bit ``k`` of ``accepts[state]`` is set if ``state`` is an accepting state for pattern ``k``.
    """

    byte_class: np.ndarray
    transitions: np.ndarray
    accepts: np.ndarray

    def run(self, data: np.ndarray) -> np.ndarray:
        """Return the DFA state after each input byte.

        The input is split into vectorized lanes, each run speculatively from the start state. A lane whose actual
        entry state differs is rerun until it converges with its previous trace, usually within one word.
        """
        padded = np.pad(
            self.byte_class.take(data), (0, _LANE_BYTES - len(data) % _LANE_BYTES)
        )
        classes = np.ascontiguousarray(padded.reshape(-1, _LANE_BYTES).T)
        table = self.transitions.ravel()
        width = self.transitions.shape[1]
        states = np.empty(classes.shape, table.dtype)
        assumed_states = state = np.zeros(classes.shape[1], table.dtype)
        for step in range(_LANE_BYTES):
            states[step] = state = table.take(state * width + classes[step])

        while not np.array_equal(
            entry_states := np.concatenate([[0], states[-1, :-1]]), assumed_states
        ):
            lanes = np.flatnonzero(entry_states != assumed_states)
            assumed_states = entry_states
            state = entry_states[lanes]
            for step in range(_LANE_BYTES):
                state = self.transitions[state, classes[step, lanes]]
                diverged = state != states[step, lanes]
                if not diverged.any():
                    break
                lanes, state = lanes[diverged], state[diverged]
                states[step, lanes] = state
        return states.T.ravel()[: len(data)]


class PrefixMatcher:
    """Single-pattern DFA that finds match end offsets from a known start offset."""

    def __init__(self, pattern: str) -> None:
        automaton = compile_patterns([pattern])
        self._moves = automaton.transitions[:, automaton.byte_class].tolist()
        self._accepts = automaton.accepts.tolist()
        self._dead = self._moves[0][SEPARATOR[0]]

    def ends(self, data: bytes, start: int) -> list[int]:
        """Return every ``end`` for which ``data[start:end]`` matches, in ascending order."""
        end_offsets, state = [], 0
        for position in range(start, len(data) + 1):
            if self._accepts[state]:
                end_offsets.append(position)
            if (
                position == len(data)
                or (state := self._moves[state][data[position]]) == self._dead
            ):
                break
        return end_offsets


def compile_patterns(
    patterns: Sequence[str], *, find_starts: bool = False
) -> Automaton:
    """Compile patterns into a minimal DFA using Thompson's construction, subset construction and Moore's algorithm.

    With ``find_starts``, the DFA reads reversed input and accepts at each position where a match starts.
    """
    if len(patterns) > MAX_PATTERNS:
        raise ValueError(f"One automaton takes at most {MAX_PATTERNS} patterns")
    nfa = _NFA(backwards=find_starts)
    start = nfa.new_state()
    if find_starts:
        nfa.moves[start].append((frozenset(range(256)), start))
    trees = [_parser.parse(pattern.encode()) for pattern in patterns]
    final_states = [
        nfa.follow(tree, nfa.new_state(start), tree.state.flags) for tree in trees
    ]
    return _minimize(_determinize(nfa, start, final_states))


class _NFA:
    """Nondeterministic finite automaton with byte-set transitions (``moves``) and epsilon transitions (``skips``)."""

    def __init__(self, backwards: bool) -> None:
        self.direction = -1 if backwards else 1
        self.moves: list[list[tuple[frozenset[int], int]]] = []
        self.skips: list[list[int]] = []

    def new_state(self, *predecessors: int) -> int:
        state = len(self.moves)
        self.moves.append([])
        self.skips.append([])
        for source in predecessors:
            self.skips[source].append(state)
        return state

    def follow(self, tree, state: int, flags: int) -> int:
        """Add the NFA fragment for a parsed pattern, starting at ``state``, and return its end state."""
        for opcode, argument in list(tree)[:: self.direction]:
            if opcode.name == "SUBPATTERN":
                _, added_flags, removed_flags, subpattern = argument
                state = self.follow(
                    subpattern, state, (flags | added_flags) & ~removed_flags
                )
            elif opcode.name == "BRANCH":
                state = self.new_state(
                    *(
                        self.follow(branch, self.new_state(state), flags)
                        for branch in argument[1]
                    )
                )
            elif opcode.name == "MAX_REPEAT":
                state = self._repeat(*argument, state, flags)
            else:
                source, state = state, self.new_state()
                self.moves[source].append(
                    (_byte_set(opcode.name, argument, flags), state)
                )
        return state

    def _repeat(
        self, min_count: int, max_count: int, subpattern, state: int, flags: int
    ) -> int:
        for _ in range(min_count):
            state = self.follow(subpattern, state, flags)
        if max_count == _parser.MAXREPEAT:
            loop = self.new_state(state)
            self.skips[self.follow(subpattern, loop, flags)].append(loop)
            return self.new_state(loop)
        exit_states = [state]
        for _ in range(max_count - min_count):
            exit_states.append(self.follow(subpattern, exit_states[-1], flags))
        return self.new_state(*exit_states)

    def closure(self, state: int) -> frozenset[int]:
        visited, frontier = set(), {state}
        while frontier:
            visited |= frontier
            frontier = {
                target for source in frontier for target in self.skips[source]
            } - visited
        return frozenset(visited)


def _byte_set(opcode: str, argument, flags: int) -> frozenset[int]:
    if opcode in ("LITERAL", "RANGE"):
        first, last = argument if opcode == "RANGE" else (argument, argument)
        byte_range = bytes(range(first, last + 1))
        return _ANY_BYTE & set(
            byte_range + byte_range.swapcase() if flags & re.IGNORECASE else byte_range
        )
    if opcode == "NOT_LITERAL":
        return _ANY_BYTE - _byte_set("LITERAL", argument, flags)
    if opcode == "ANY":
        return _ANY_BYTE if flags & re.DOTALL else _ANY_BYTE - set(b"\n")
    if opcode == "CATEGORY":
        members = frozenset(
            b"".join(
                re.findall(
                    _CATEGORIES[argument.name.rpartition("_")[2]], bytes(range(128))
                )
            )
        )
        return _ANY_BYTE - members if "_NOT_" in argument.name else members
    if opcode == "IN":
        parts = [
            _byte_set(op.name, value, flags)
            for op, value in argument
            if op.name != "NEGATE"
        ]
        return (
            _ANY_BYTE.difference(*parts)
            if argument[0][0].name == "NEGATE"
            else frozenset().union(*parts)
        )
    raise ValueError(
        f"Anchors, look-arounds, back-references and lazy repeats are not supported: {opcode}"
    )


def _determinize(nfa: _NFA, start: int, final_states: Sequence[int]) -> Automaton:
    """Convert an NFA to a DFA by subset construction. Bytes with identical transitions share an equivalence class."""
    labels = list(
        dict.fromkeys(
            [_ANY_BYTE, *(label for moves in nfa.moves for label, _ in moves)]
        )
    )
    membership = np.array([[byte in label for label in labels] for byte in range(256)])
    _, representatives, byte_class = np.unique(
        membership, axis=0, return_index=True, return_inverse=True
    )
    label_classes = {
        label: np.flatnonzero(mask).tolist()
        for label, mask in zip(labels, membership[representatives].T)
    }
    edges = [
        [(label_classes[label], nfa.closure(target)) for label, target in moves]
        for moves in nfa.moves
    ]

    subsets = [nfa.closure(start)]
    state_ids, transitions = {subsets[0]: 0}, []
    for subset in subsets:
        targets = [frozenset()] * len(representatives)
        for classes, closure in (edge for state in subset for edge in edges[state]):
            for class_id in classes:
                targets[class_id] |= closure
        for target in targets:
            if state_ids.setdefault(target, len(subsets)) == len(subsets):
                subsets.append(target)
        if len(subsets) > MAX_STATES:
            raise ValueError(
                f"The patterns need over {MAX_STATES} states; counted repeats multiply them"
            )
        transitions.append([state_ids[target] for target in targets])
    accepts = [
        sum(1 << bit for bit, final in enumerate(final_states) if final in subset)
        for subset in subsets
    ]
    return Automaton(
        byte_class.ravel().astype(np.uint8),
        np.array(transitions),
        np.array(accepts, np.int64),
    )


def _minimize(dfa: Automaton) -> Automaton:
    """Minimize a DFA with Moore's algorithm, refining state groups by their transitions until they are stable."""
    group, group_count = dfa.accepts, 0
    while True:
        signatures = np.column_stack([group, group[dfa.transitions]])
        group_ids: dict[bytes, int] = {}
        group = np.array(
            [group_ids.setdefault(row.tobytes(), len(group_ids)) for row in signatures],
            np.int32,
        )
        if len(group_ids) == group_count:
            break
        group_count = len(group_ids)
    representatives = np.unique(group, return_index=True)[1]
    return Automaton(
        dfa.byte_class,
        group[dfa.transitions[representatives]],
        dfa.accepts[representatives],
    )
