"""Results remembered per word for tokenizers that drop white space."""

from __future__ import annotations

import json
import re
import string
from collections.abc import Callable

from tokenizers import Tokenizer

MEMO_WORDS = 800_000
MEMO_WORD_CHARS = 64

# str.split() also cuts at these four, which tokenizers treat as symbols.
_SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")

_LETTERS_AND_MARKS = re.compile(rf"([A-Za-zÀ-ÖØ-öø-ɏ]+)([{re.escape(string.punctuation)}]*)")


class WordMemo(dict):
    """Maps words to results that ``work_out`` finds on first sight.

    ``MEMO_WORDS`` bounds its size: a full memo starts again.  Long words aren't kept.
    """

    def work_out(self, word: str):
        raise NotImplementedError

    def __missing__(self, word: str):
        value = self.work_out(word)
        self.keep(word, value)
        return value

    def keep(self, word: str, value) -> None:
        """Remember a result."""
        if len(word) <= MEMO_WORD_CHARS:
            if len(self) >= MEMO_WORDS:
                self.clear()
            self[word] = value


_KEPT: dict[str, WordMemo] = {}


def kept_memo(key: str, make: Callable[[], WordMemo]) -> WordMemo:
    """The memo that ``make`` makes, kept for the tasks that this Python process runs next.

    Only the memo of the latest ``key`` is kept.
    """
    if key not in _KEPT:
        _KEPT.clear()
        _KEPT[key] = make()
    return _KEPT[key]


def drops_spaces(spec: str) -> bool:
    """Whether a text's tokens are those of its words, whatever white space is between them.

    ``spec`` is the content of a ``tokenizers`` file.  Added tokens must not contain or take
    in white space.
    """
    tokenizer = Tokenizer.from_str(spec)
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    one, two = ([p for p, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalize(t))]
                for t in ("a", "a \n a"))
    return two == one * 2 and not any(
        t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(r"\s", t["content"])
        for t in json.loads(spec)["added_tokens"])


def parts_words(spec: str) -> bool:
    """Whether the tokens of a word are those of its ``word_parts``.

    The tokenizer must ignore case and cut between letters and the marks behind them, and no
    added token may start with a letter.
    """
    tokenizer = Tokenizer.from_str(spec)
    if not tokenizer.normalizer or tokenizer.normalizer.normalize_str("A") != "a":
        return False
    letter, marks, both = ([p for p, _ in tokenizer.pre_tokenizer.pre_tokenize_str(t)]
                           for t in ("a", string.punctuation, "a" + string.punctuation))
    return both == letter + marks and not any(
        t["content"][:1].isalpha() for t in json.loads(spec)["added_tokens"])


def word_parts(word: str) -> tuple[str, str]:
    """A word of Latin letters without its capital, and the marks behind it; other words as they are."""
    found = _LETTERS_AND_MARKS.fullmatch(word)
    if not found:
        return word, ""
    stem, marks = found.groups()
    return stem[0].lower() + stem[1:], marks


def split_words(text: str) -> list[str]:
    """The words of a text, cut at white space that every tokenizer also takes for such."""
    if any(c in text for c in _SEPARATORS):
        return [w for w in re.split(r"[ \t-\r]+", text) if w]
    return text.split()
