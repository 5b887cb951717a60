"""Token ids of a BPE tokenizer whose tokens never cross white space."""

from __future__ import annotations

import json
import re
import unicodedata
from functools import lru_cache

import numpy as np

#: Bytes of words and ids that a task remembers before it starts anew.
REMEMBERED = 1 << 26
LATIN = [chr(i) for i in range(1, 256)]


def _class(kinds: str) -> str:
    """A character class of the Latin-1 characters whose Unicode category starts so."""
    return "".join(re.escape(c) for c in LATIN if unicodedata.category(c)[0] in kinds)


def _token_bytes() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies: itself
    where it is visible, else the next one from 256 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class WordIds:
    """Encodes texts as the ``tokenizers`` library does with the same file.

    The file's tokenizer lower-cases, drops white space and marks the end of each word, so
    a word has the same ids everywhere: it is encoded once and then looked up. New words go
    to ``tiktoken`` in one string, with the file's merges as ranks and a zero byte as the
    end of word. Words with a character outside Latin-1, a zero byte or the start of a
    special token go to ``tokenizers`` itself.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        suffix, codes = model["end_of_word_suffix"], _token_bytes()
        as_bytes = lambda token: bytes(codes[c] for c in token.removesuffix(suffix)) + b"\0" * token.endswith(suffix)
        merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        # Later pairs that spell an earlier token add nothing.
        spelled = dict.fromkeys([*(bytes([b]) for b in range(256)), *(bytes([b, 0]) for b in range(256)), *map(as_bytes, [_once(m, suffix) for m in merged])])
        ranks = {token: rank for rank, token in enumerate(spelled)}
        self.ids = np.zeros(len(ranks), "<u4")
        for token, number in model["vocab"].items():
            if all(c in codes for c in token.removesuffix(suffix)) and (rank := ranks.get(as_bytes(token))) is not None:
                self.ids[rank] = number
        self.space = ranks[b" "]
        self.bpe = tiktoken.Encoding("words", pat_str=r"[^\x00 ]+\x00| ", mergeable_ranks=ranks, special_tokens={})
        letters, numbers = _class("L"), _class("N")
        self.part = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{letters}]+|[{numbers}]|[^ {letters}{numbers}]+")
        self.odd = re.compile(r"[^\x01-\x84\x86-\x9f\xa1-\xff]|<\|")
        self.known: dict[bytes, bytes] = {}
        self.remembered = 0

    def _learn(self, words: list[bytes]) -> None:
        text = b" ".join(words).decode()
        if self.odd.search(text) or not text.isprintable():
            odd = {w for w in words if self.odd.search(t := w.decode()) or not t.isprintable()}
            for w in odd:
                self.known[w] = np.array(self.tokenizer.encode(w.decode(), add_special_tokens=False).ids, "<u4").tobytes()
            words = [w for w in words if w not in odd]
            text = b" ".join(words).decode()
        if words:
            ranks = np.array(self.bpe.encode_ordinary(self.part.sub("\\g<0>\0", text.lower())))
            data = self.ids[ranks].tobytes()
            ends = np.append(np.flatnonzero(ranks == self.space), len(ranks)) * 4
            starts = [0, *(ends[:-1] + 4).tolist()]
            self.known.update(zip(words, [data[a:b] for a, b in zip(starts, ends.tolist())]))

    def __call__(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers."""
        if self.remembered > REMEMBERED:
            self.known.clear()
            self.remembered = 0
        split = []
        for text in texts:
            data = text.encode("utf-8", "replace")
            # Upper-case letters are folded later anyway, but could spell a special token here.
            split.append((data if b"<|" in data else data.lower()).split())
        found = [list(map(self.known.get, words)) for words in split]
        new = {w for words, ids in zip(split, found) if None in ids for w, i in zip(words, ids) if i is None}
        if new:
            self._learn(list(new))
            self.remembered += sum(len(w) + len(self.known[w]) + 170 for w in new)  # 170: what an entry takes by itself
            found = [
                [self.known[w] if i is None else i for w, i in zip(words, ids)] if None in ids else ids
                for words, ids in zip(split, found)
            ]
        return list(map(b"".join, found))


def _once(token: str, suffix: str) -> str:
    """The token with the end of word at its end only."""
    return token.replace(suffix, "") + suffix * token.endswith(suffix)


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    return WordIds(path)
