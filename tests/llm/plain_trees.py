"""Pure-Python reference for Merkle tree hashing and diffing, operating directly on the texts."""

import re
from hashlib import sha256


def _hash(level: str, parts: list[str]) -> str:
    return sha256("".join([level, *parts]).encode()).hexdigest()


def _sentences(line: str) -> list[str]:
    return re.split("(?<=[.!?]) ", line)


def _line_hash(line: str) -> str:
    return _hash(
        "paragraph", [_hash("sentence", [sentence]) for sentence in _sentences(line)]
    )


def _sections(text: str) -> list[tuple[str, ...]]:
    sections: list[list[str]] = [[]]
    for line in text.split("\n"):
        sections[-1].append(line)
        if not line.strip(" ") or _line_hash(line) < "4":
            sections.append([])
    return [tuple(lines) for lines in sections if lines]


def root(text: str) -> str:
    """Return the Merkle root hash of a text."""
    return _hash(
        "root",
        [_hash("section", list(map(_line_hash, lines))) for lines in _sections(text)],
    )


def likeness(text: str, other: str) -> float:
    """Return the Dice coefficient of the sentence sets, each with its full text as an extra item."""
    left, right = (
        {
            (doc,),
            *(sentence for line in doc.split("\n") for sentence in _sentences(line)),
        }
        for doc in (text, other)
    )
    return 2 * len(left & right) / (len(left) + len(right))


def _find_unmatched_lines(text: str, other: str) -> dict[int, str]:
    other_sections = set(_sections(other))
    lines = [
        (line, section in other_sections)
        for section in _sections(text)
        for line in section
    ]
    return {
        line_no: line
        for line_no, (line, is_shared) in enumerate(lines)
        if not is_shared
    }


def edits(text: str, other: str) -> list[tuple[int, list[int]]]:
    """Return (line index, new sentence indices) for lines not in ``other``'s unmatched sections."""
    old_lines = set(_find_unmatched_lines(other, text).values())
    old_sentences = {sentence for line in old_lines for sentence in _sentences(line)}
    return [
        (
            line_no,
            [
                i
                for i, sentence in enumerate(_sentences(line))
                if sentence not in old_sentences
            ],
        )
        for line_no, line in _find_unmatched_lines(text, other).items()
        if line not in old_lines
    ]
