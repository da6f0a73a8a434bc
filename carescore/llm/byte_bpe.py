"""Ids of a byte-level BPE tokenizer file, through the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np

from carescore.llm.wordids import WordIds, in_a_row

TOKENIZER_FILE = "byte_bpe_50k.json"
_WORDS_PER_CALL = 500
_LETTERS = "".join(c for c in map(chr, range(256)) if c.isascii() and c.isalpha() or c >= "À" and c not in "×÷")
_MARKS = ".,;:!?\"()*#$%&/-"
_PLAIN_CHARS = "[" + re.escape(_LETTERS + _MARKS) + "]+"
_PLAIN_WORD = re.compile(rf"{_PLAIN_CHARS}(?:\n{_PLAIN_CHARS})*").fullmatch


def default_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _plain_pieces(tokenizer) -> Callable[[str], list[str]] | None:
    """Cuts plain words (letters, common marks, single line ends) into the pieces that the model takes.

    The tokenizer's own cutting handles any text and costs more than the encoding.  None
    if it cuts plain words in another way, or changes them first.
    """
    before = tokenizer.pre_tokenizer
    chars = _LETTERS + _MARKS + " \n"
    if before is None or tokenizer.normalizer or any(set(t.content) <= set(chars) for t in tokenizer.get_added_tokens_decoder().values()):
        return None
    spelling = {ord(c): "".join(x for x, _ in before.pre_tokenize_str(c)) for c in chars}
    space, line = spelling[ord(" ")], spelling[ord("\n")]
    runs = [f"(?:{re.escape(space)})?[{re.escape(x.translate(spelling))}]+" for x in (_LETTERS, _MARKS)]
    find = re.compile("|".join([*runs, re.escape(line)])).findall
    sample = f" {_LETTERS}{_MARKS}\n{_LETTERS} {_MARKS}\n{_MARKS}{_LETTERS} {_LETTERS}\n{_LETTERS}"
    if not (space and line) or find(sample.translate(spelling)) != [x for x, _ in before.pre_tokenize_str(sample)]:
        return None
    return lambda text: find(text.translate(spelling))


@lru_cache(maxsize=2)
def load_encoder(path: str, special_as_text: bool = True) -> WordIds:
    """The encoder of a tokenizer file, kept for the life of a worker; it adds no special tokens.

    The string of a special token inside a text is ordinary text, so nobody can write one into
    a document.  Without ``special_as_text`` it gives that token, as in the library's own default.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = special_as_text
    opens = np.zeros(tokenizer.get_vocab_size(), dtype=bool)
    for piece, i in tokenizer.get_vocab().items():
        opens[i] = piece.startswith("Ġ")  # how byte-level vocabularies write a space

    def encode_all(texts: list[str]) -> list[list[int]]:
        return [x.ids for x in tokenizer.encode_batch(texts, add_special_tokens=False)]

    pieces = _plain_pieces(tokenizer)

    def encode_plain(text: str) -> list[int]:
        """The ids of space-led plain words, each distinct piece of them encoded once."""
        found = pieces(text)
        ids = {p: [t.id for t in tokenizer.model.tokenize(p)] for p in set(found)}
        return list(chain.from_iterable([ids[p] for p in found]))

    def encode_words(words: list[str], leading: bool) -> Iterator[tuple]:
        """Words go in long lines; the ids that start with a space show where each word begins."""
        plain = [i for i, w in enumerate(words) if _PLAIN_WORD(w)] if pieces and not leading else []
        known = set(plain)
        others = [i for i, w in enumerate(words) if i not in known and not (w[0].isspace() or w[-1].isspace())]
        if leading:
            yield in_a_row(others, encode_all([words[i] for i in others]))
            return
        lines = [others[i:i + _WORDS_PER_CALL] for i in range(0, len(others), _WORDS_PER_CALL)]
        spaced = lambda group: "".join([" " + words[i] for i in group])
        for group, ids in chain([(plain, encode_plain(spaced(plain)))] if plain else [], zip(lines, encode_all([spaced(x) for x in lines]))):
            ids = np.array(ids, dtype=np.uint32)
            cuts = np.flatnonzero(opens[ids])
            if len(cuts) == len(group):
                yield group, ids, np.diff(cuts, append=len(ids))
            else:
                yield in_a_row(group, encode_all([" " + words[i] for i in group]))

    return WordIds(encode_words, lambda text: encode_all([text])[0], opening_differs=True)
