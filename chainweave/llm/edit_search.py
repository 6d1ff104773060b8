"""The cheapest edits that turn a conversation's messages into proper turns.

Proper turns are an optional system message, then user and assistant in turn, or
nothing. The search is iterative-deepening A*: depth first through the edits in
alphabetical order, within a cost bound that grows by one until a way ends
properly. That way is the answer: the cheapest edits and, of equally cheap ones,
the alphabetically first. States that failed are remembered with the budget they
failed on. A long conversation is searched in segments, then over the segments'
own answers, so the work grows in proportion to its length.
"""

from __future__ import annotations

from functools import lru_cache

DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5
WHOLE, SEGMENT = 96, 6  # steps searched at once, and those of a segment beyond that

# What is expected next: anything, or what follows system, user, assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
WANTED = "uuau"
PROPER = (START, ASSISTANT)

Edge = tuple[str, int, int, int]  # edits, cost, next state, steps taken
INSERTS = tuple([("I", INSERT, FOLLOWS[s][WANTED[s]], 0)] for s in range(4))


@lru_cache(64)
def _message(initial: str, fault: str) -> tuple[list[Edge], ...]:
    """Edits of one message from each state, alphabetically."""
    out = []
    for state in range(4):
        edges = [("D", DELETE, state, 1), *INSERTS[state]]
        if fault not in "bd":
            extra = TRUNCATED if fault == "t" else 0
            if initial in FOLLOWS[state]:
                edges.append(("K", extra, FOLLOWS[state][initial], 1))
            edges.append(("R", extra + REROLE, FOLLOWS[state][WANTED[state]], 1))
        out.append(edges)
    return tuple(out)


def _search(steps: list, start: int, ends: tuple[int, ...], last: tuple[list[Edge], ...]) -> tuple[str, int]:
    """Edits and cost of the best way from ``start`` through all steps to a state of ``ends``."""
    least = [0]  # no way through the steps that are left costs less
    for step in reversed(steps):
        least.append(least[-1] + min((cost for edges in step for _, cost, _, taken in edges if taken), default=0))
    least.reverse()
    steps, n, failed = [*steps, last], len(steps), {}

    def follow(at: int, state: int, budget: int) -> list[str] | None:
        if at == n and state in ends:
            return []
        if failed.get((at, state), -1) >= budget:
            return None
        for edits, cost, to, taken in steps[at][state]:
            if cost + least[at + taken] <= budget:
                way = follow(at + taken, to, budget - cost)
                if way is not None:
                    way.append(edits)
                    return way
        failed[at, state] = budget
        return None

    bound = least[0]
    while (way := follow(0, start, bound)) is None:
        bound += 1
    return "".join(reversed(way)), bound


def _segment(steps: list, last: tuple[list[Edge], ...], system: bool) -> tuple[list[Edge], ...]:
    """A segment as one step: from each state its best way to every state that can be reached."""
    out = []
    for start in range(4):
        ends = {USER, ASSISTANT} | ({start} if start < USER else set()) | ({SYSTEM} if start == START and system else set())
        out.append(sorted((*_search(steps, start, (end,), last), end, 1) for end in ends))
    return tuple(out)


def cheapest_edits(initials: str, faults: str) -> tuple[str, int]:
    """Letters of the cheapest edits, one for each message, and their cost.

    ``initials`` holds each message's role (``s``, ``u``, ``a`` or anything else)
    and ``faults`` its fault: ``b`` (blank) and ``d`` (duplicate) must go, ``t``
    (truncated) costs extra if kept. The letters are D (delete), K (keep) and R
    (give it the role that is expected). Missing messages may be inserted too, but
    never are: deleting two others costs less than one insertion.
    """
    steps, last = [_message(i, f) for i, f in zip(initials, faults)], INSERTS
    while len(steps) > WHOLE:
        parts = [steps[k : k + SEGMENT] for k in range(0, len(steps), SEGMENT)]
        steps = [_segment(part, last, any(to == SYSTEM for step in part for _, _, to, taken in step[START] if taken)) for part in parts]
        last = ([], [], [], [])
    return _search(steps, START, PROPER, last)


def edited_roles(initials: str, edits: str) -> str:
    """For each message ``-`` if deleted, ``=`` if kept, else the initial of its new role."""
    state, out = START, []
    for initial, edit in zip(initials, edits):
        if edit != "D":
            state = FOLLOWS[state][initial if edit == "K" else WANTED[state]]
        out.append({"D": "-", "K": "="}.get(edit) or "ua"[state == ASSISTANT])
    return "".join(out)
