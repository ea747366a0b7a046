"""Restoring words that were disguised by look-alike characters, spacing or repeated letters."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

# The letters of the character model: a to z, one for all other letters, and 0 for what ends a word.
OTHER = 27
SYMBOLS = 28
CONTEXTS = SYMBOLS ** 3

# Characters that stand for letters, by their looks.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l", "*": "aeiou"}
GAPS = " .-_*'~"

# Natural logarithms of how likely a writer is to do this to a letter.
REPLACED = -1.0
GAP_ADDED = -0.5
REPEATED = -1.5

_MARKS = re.escape("".join(LOOKALIKES))
_LETTER = r"[^\W\d_]"
# Tokens to look into: a letter beside a look-alike, separated single letters, or three alike in a row.
_DISGUISED = re.compile(rf"{_LETTER}[{_MARKS}]|[{_MARKS}]{_LETTER}|^\w(?:[.\-_*'~]\w)+$|({_LETTER})\1\1")
_SPACED = re.compile(rf"(?<!\S)[\w{_MARKS}](?:\s[\w{_MARKS}]){{3,}}(?!\S)")
_EDGES = ".,;:?!\"'()[]{}<>|…«»“”„-–—/\\=~^"


def _symbol(character: str) -> int:
    if "a" <= character <= "z":
        return ord(character) - 96
    return OTHER if character.isalpha() else 0


_TABLE = np.array([_symbol(chr(c).lower()[0]) for c in range(0x3000)], "int32")


def letter_runs(texts: DataFrame, column: str) -> np.ndarray:
    """How often each run of four symbols occurs in all texts: at most 28 to the power of 4 numbers.

    Single letters between spaces are left out, as they are often words pulled apart.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(CONTEXTS * SYMBOLS, "int64")
        for batch in batches:
            for text in batch[column]:
                points = np.frombuffer(f"   {text or ''} ".encode("utf-32-le"), "<u4")
                s = _TABLE[np.minimum(points, len(_TABLE) - 1)]
                alone = (s[:-2] == 0) & (s[1:-1] > 0) & (s[2:] == 0)
                runs = ((s[:-3] * SYMBOLS + s[1:-2]) * SYMBOLS + s[2:-1]) * SYMBOLS + s[3:]
                runs = runs[~(alone[:-1] | alone[1:])]
                if len(runs) < 50_000:
                    np.add.at(total, runs, 1)
                else:
                    total += np.bincount(runs, minlength=len(total))
        at = np.flatnonzero(total)
        yield pd.DataFrame({"run": at, "n": total[at]})

    out = np.zeros(CONTEXTS * SYMBOLS, "int64")
    for run, n in texts.select(column).mapInPandas(count, "run int, n long").groupBy("run").sum("n").collect():
        out[run] = n
    return out


def log_odds(runs: np.ndarray, trust: float = 5.0) -> np.ndarray:
    """Log-probabilities of each symbol after every three; rare contexts lean on shorter ones."""
    counts = runs.reshape((SYMBOLS,) * 4).astype("float64")
    p = np.full(SYMBOLS, 1 / SYMBOLS)
    for shorter in ((0, 1, 2), (0, 1), (0,), ()):
        seen = counts.sum(axis=shorter)
        p = (seen + trust * p) / (seen.sum(axis=-1, keepdims=True) + trust)
    return np.log(p).ravel().astype("float32")


class Restorer:
    """Finds the likeliest original of disguised words under a character model.

    Every character is a choice of readings: itself, the letters it looks like, or nothing for
    gaps and repeats.  The choices form a lattice, and the best path through it balances how
    likely each disguise is against how likely the letters are in a row.
    """

    def __init__(self, log_p: np.ndarray) -> None:
        self.log_p = log_p.tolist()

    def _readings(self, character: str, before: str) -> list[tuple[str, float]]:
        out = [(character, 0.0)]
        out += [(letter, REPLACED) for letter in LOOKALIKES.get(character, "")]
        if character in GAPS:
            out.append(("", GAP_ADDED))
        elif character == before and character.isalpha():
            out.append(("", REPEATED))
        return out

    def restore(self, text: str) -> str:
        """The likeliest original of a lower-case text."""
        paths, before = {0: (0.0, "")}, ""
        for character in text + " ":
            further: dict[int, tuple[float, str]] = {}
            readings = self._readings(character, before)
            for context, (score, out) in paths.items():
                for letter, cost in readings:
                    after, total = context, score + cost
                    if letter:
                        run = context * SYMBOLS + _symbol(letter)
                        after, total = run % CONTEXTS, total + self.log_p[run]
                    if after not in further or further[after][0] < total:
                        further[after] = total, out + letter
            paths, before = further, character
        return max(paths.values())[1].rstrip()

    def token(self, token: str) -> str:
        """A token in lower case without the marks around it, restored if it looks disguised."""
        bare = token.lower().strip(_EDGES)
        return self.restore(bare) if _DISGUISED.search(bare) else bare

    def joined(self, text: str) -> str:
        """``text`` with single characters in a row, such as ``w o r d``, put together again."""
        return _SPACED.sub(lambda m: self.restore(m[0].lower()), text)
