"""Documents made up for the tests."""

import random
import re

SCHEMA = (
    "doc_id long, text string, source string, size string, target int, score string, fingerprint int, "
    "kept string, removed_lines string, shards int, range int, found string, length int, quality int"
)
WORDS = [a + b + c for a in ("ka", "lo", "mi", "tu", "sé") for b in ("ra", "no", "vi", "del") for c in ("", "s", "tan", "más")]


def prose(seed: int, words: int, line: int = 12) -> str:
    r = random.Random(seed)
    out = [r.choice(WORDS) + str(r.randrange(40)) for _ in range(words)]
    return "\n".join(" ".join(out[i : i + line]) for i in range(0, words, line))


PASSAGE = prose(900, 72)
TEXTS = [
    (1, prose(1, 200)),
    (2, prose(1, 200)),  # a copy
    (3, prose(1, 200).replace("\n", " ", 3) + " end"),  # nearly one
    (4, prose(4, 90) + "\n" + PASSAGE + "\n" + prose(5, 60)),
    (5, prose(6, 80) + "\n" + PASSAGE),
    (6, None),
    (7, ""),
    (8, " \t\n  \n"),
    (9, "One"),
    (10, "Released under the MIT License.\nÉtude, the Apache license; GENERAL public-license"),
    (11, "so be it\n" * 60),
    (12, prose(12, 30_000)),
    (13, "a<|endoftext|>b   c\r\n\x0b漢字 ½ don't"),
    (14, "## $$ %% " * 30),
    (None, prose(14, 70)),
    (None, prose(15, 70)),
    (15, prose(16, 70)),
    (15, prose(16, 70)),  # a repeated row
    (16, prose(17, 70)),
]
SOURCES = ["a", "b", None, "c", "a", "é"]
ODD = [(d, t, SOURCES[i % 6], "x", 1, "y", 2, "z", "q", 3, 4, "f", 5, None) for i, (d, t) in enumerate(TEXTS)]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
