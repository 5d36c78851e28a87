"""A minimal acyclic transducer from words to token ids, read through a memory map.

Words are added in byte order and states with equal continuations are shared, so
both beginnings and endings are stored once.  Every transition carries the number
of words that sort before it; their sum along a path is the word's number, which
points to its ids.  The file is one block that many processes can map at once.
"""

from __future__ import annotations

import mmap
from collections.abc import Iterable

import numpy as np

SECTIONS = (("first", "<u4"), ("final", "u1"), ("label", "u1"), ("target", "<u4"), ("skip", "<u4"),
            ("id_start", "<u4"), ("ids", "<u4"))


class _Builder:
    def __init__(self) -> None:
        self.edges: list[dict[int, int]] = [{}]
        self.final = [False]
        self.shared: dict[tuple, int] = {}
        self.open: list[tuple[int, int, int]] = []
        self.last = b""

    def add(self, word: bytes) -> None:
        same = 0
        while same < min(len(word), len(self.last)) and word[same] == self.last[same]:
            same += 1
        self.close(same)
        state = self.open[-1][2] if self.open else 0
        for byte in word[same:]:
            self.edges.append({})
            self.final.append(False)
            self.edges[state][byte] = len(self.edges) - 1
            self.open.append((state, byte, len(self.edges) - 1))
            state = len(self.edges) - 1
        self.final[state] = True
        self.last = word

    def close(self, depth: int) -> None:
        while len(self.open) > depth:
            parent, byte, state = self.open.pop()
            meaning = (self.final[state], *self.edges[state].items())
            self.edges[parent][byte] = self.shared.setdefault(meaning, state)


def compile_lexicon(entries: Iterable[tuple[bytes, list[int]]]) -> bytes:
    """The transducer file for distinct words and their ids."""
    entries = sorted(entries)
    builder = _Builder()
    for word, _ in entries:
        builder.add(word)
    builder.close(0)
    order, place = [0], {0: 0}
    for state in order:
        for target in builder.edges[state].values():
            if target not in place:
                place[target] = len(order)
                order.append(target)
    below: dict[int, int] = {}

    stack = [0]
    while stack:
        state = stack[-1]
        waiting = [t for t in builder.edges[state].values() if t not in below]
        if waiting:
            stack.extend(waiting)
        else:
            below[state] = builder.final[state] + sum(below[t] for t in builder.edges[state].values())
            stack.pop()
    parts: dict[str, list[int]] = {name: [] for name, _ in SECTIONS}
    for state in order:
        parts["first"].append(len(parts["label"]))
        parts["final"].append(builder.final[state])
        skip = int(builder.final[state])
        for byte, target in builder.edges[state].items():
            parts["label"].append(byte)
            parts["target"].append(place[target])
            parts["skip"].append(skip)
            skip += below[target]
    parts["first"].append(len(parts["label"]))
    for _, ids in entries:
        parts["id_start"].append(len(parts["ids"]))
        parts["ids"].extend(ids)
    parts["id_start"].append(len(parts["ids"]))
    body = [np.array(parts[name], dtype=kind).tobytes() for name, kind in SECTIONS]
    padded = [b + bytes(-len(b) % 4) for b in body]
    header = np.array([len(b) for b in body], dtype="<u4").tobytes()
    return header + b"".join(padded)


class Lexicon:
    """Looks words up in a memory-mapped transducer file."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as file:
            self.map = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        view = memoryview(self.map)
        sizes = view[: 4 * len(SECTIONS)].cast("I")
        at = 4 * len(SECTIONS)
        self.at: dict[str, int] = {}
        part: dict[str, memoryview] = {}
        for (name, kind), size in zip(SECTIONS, sizes):
            self.at[name] = at
            part[name] = view[at : at + size].cast("I") if kind == "<u4" else view[at : at + size]
            at += size + -size % 4
        self.first, self.final, self.target = part["first"], part["final"], part["target"]
        self.skip, self.id_start = part["skip"], part["id_start"]

    def ids(self, word: bytes) -> bytes | None:
        """The word's ids as little-endian unsigned 32-bit integers, or None if it is unknown."""
        state = number = 0
        labels, find = self.at["label"], self.map.find
        for i in range(len(word)):
            edge = find(word[i : i + 1], labels + self.first[state], labels + self.first[state + 1])
            if edge < 0:
                return None
            number += self.skip[edge - labels]
            state = self.target[edge - labels]
        if not self.final[state]:
            return None
        start, ids = self.id_start[number], self.at["ids"]
        return self.map[ids + 4 * start : ids + 4 * self.id_start[number + 1]]
