"""Infer what the pages of one site have in common, as a pattern of tags, optional and repeated groups and text slots.

A page is a stream of tokens: opening and closing tags, and ``#`` for text. The
pattern is union-free: a mismatch between two pages never becomes a choice, but
a repeated group if the tokens repeat what stands before them, else an optional
one.
"""

from __future__ import annotations

from difflib import SequenceMatcher
from functools import reduce
from typing import NamedTuple

TEXT = "#"


class Stream(NamedTuple):
    """Tokens with repetitions folded; ``places`` has the folded position of each original token."""

    tokens: list[str]
    places: list[int]


def fold_repeats(tokens: list[str]) -> Stream:
    """Keep one of each run of equal neighbouring groups."""
    kept: list[str] = []
    places: list[int] = []
    # Where each token stands, so that only groups that end alike are compared.
    seen: dict[str, list[int]] = {}
    for token in tokens:
        kept.append(token)
        places.append(len(kept) - 1)
        own = seen.setdefault(token, [])
        own.append(len(kept) - 1)
        for at in own[-2::-1]:
            size = len(kept) - 1 - at
            if 2 * size > len(kept):
                break
            if kept[-size] == kept[-2 * size] and kept[-size:] == kept[-2 * size : -size]:
                for gone in kept[-size:]:
                    seen[gone].pop()
                del kept[-size:]
                places[-1] = len(kept) - 1
                # The folded group's other tokens are the last ones with places beyond the end.
                back = len(places) - 2
                while back >= 0 and places[back] >= len(kept):
                    places[back] -= size
                    back -= 1
                break
    return Stream(kept, places)


class Slot(NamedTuple):
    token: str
    optional: bool


def align(wrapper: list[str], tokens: list[str]) -> list[tuple[str, int, int, int, int]]:
    return SequenceMatcher(None, wrapper, tokens, autojunk=False).get_opcodes()


def merge(one: list[Slot], other: list[Slot]) -> list[Slot]:
    """The pattern of all streams behind two patterns; what either lacks is optional."""
    merged: list[Slot] = []
    for kind, a, b, c, d in align([s.token for s in one], [s.token for s in other]):
        if kind == "equal":
            merged += [Slot(s.token, s.optional or t.optional) for s, t in zip(one[a:b], other[c:d], strict=True)]
        else:
            merged += [Slot(s.token, True) for s in (*one[a:b], *other[c:d])]
    return merged


def infer(streams: list[list[str]]) -> list[Slot]:
    """The pattern of several folded streams; what some of them lack is optional."""
    return reduce(merge, ([Slot(t, False) for t in tokens] for tokens in streams)) if streams else []


def slots_of(wrapper: list[Slot], tokens: list[str]) -> list[int]:
    """For each token of a folded stream the slot that takes it, or -1."""
    out = [-1] * len(tokens)
    for kind, a, b, c, _ in align([s.token for s in wrapper], tokens):
        if kind == "equal":
            out[c : c + b - a] = range(a, b)
    return out
