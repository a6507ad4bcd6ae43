"""Texts cut into parts that a subword tokenizer treats independently.

The tokenizers used here never build a token across a single space that has
a non-space character on both sides, except that the space may lead the word
after it. A text is therefore the sequence of its parts, and each distinct
part needs encoding only once per worker: natural text repeats its words so
often that this is several times faster than encoding whole texts.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfwise.llm.worker import worker_state

# Longer parts are hardly ever repeated, so they are not worth the memory.
LONGEST_KEPT = 48
MOST_KEPT = 600_000
ENCODED_AT_ONCE = 20_000

_NEXT_TO_SPACE = re.compile(r" \s|\s ")
_LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def parts(text: str) -> list[str]:
    """Cut ``text`` at every lone space; ``" ".join(parts(text)) == text``."""
    if _NEXT_TO_SPACE.search(text):
        return _LONE_SPACE.split(text)
    return text.split(" ")


class PartCache(dict):
    """A dictionary that computes missing values and keeps a bounded number of them.

    When it is full, its content becomes the older generation, from which parts
    are taken back when they occur again; only what was not met since is forgotten.
    """

    def __init__(self, compute):
        super().__init__()
        self.compute, self.older = compute, {}

    def make_room(self, number: int) -> None:
        if len(self) + number > MOST_KEPT:
            self.older = dict(self)
            self.clear()

    def __missing__(self, part: str):
        value = self.older.get(part)
        if value is None:
            value = self.compute(part)
        if len(part) <= LONGEST_KEPT:
            self.make_room(1)
            self[part] = value
        return value


class PartwiseEncoder:
    """Ids of whole texts, exactly as the ``tokenizers`` library gives them.

    Special tokens are not added; their strings inside a text become special
    ids, which is the library's default.
    """

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs the tasks in parallel
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        special = sorted(self.tokenizer.get_added_tokens_decoder().items())
        # Texts on both sides of a special token never influence each other's ids.
        self._border_id, self._border = next(((i, t.content) for i, t in special if t.special), (None, None))
        self._first = PartCache(self._encode)
        self._later = PartCache(lambda part: self._encode(" " + part))

    def _encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _learn(self, found: Iterable[str]) -> None:
        """Encode the new ones among some parts together, with a special token between them."""
        if self._border is None:
            return
        known, older = self._later, self._later.older
        new = [
            part
            for part in found
            if part not in known and part not in older and len(part) <= LONGEST_KEPT and self._border not in part
        ]
        known.make_room(len(new))
        for at in range(0, len(new), ENCODED_AT_ONCE):
            some = new[at : at + ENCODED_AT_ONCE]
            joined = "".join(f" {part}{self._border}" for part in some)
            ids = np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, np.uint32)
            ends = (4 * np.flatnonzero(ids == self._border_id)).tolist()
            ids = ids.tobytes()
            known.update(
                (part, ids[start:end]) for part, start, end in zip(some, [0, *(end + 4 for end in ends)], ends)
            )

    def _encode_spaced(self, texts: list[str]) -> list[bytes]:
        """Ids of texts whose spaces all stand alone, by way of Arrow's dictionary of their words."""
        words = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        coded = words.values.dictionary_encode()
        vocabulary, word = coded.dictionary.to_pylist(), coded.indices.to_numpy()
        self._learn(vocabulary)
        encoded = list(map(self._later.__getitem__, vocabulary))
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        starts, counts = (np.cumsum(sizes) - sizes)[word], sizes[word]
        ends = np.cumsum(counts)
        # Every word's ids are gathered from those of the dictionary.
        source = np.repeat(starts - ends + counts, counts) + np.arange(ends[-1])
        ids = memoryview(np.frombuffer(b"".join(encoded), np.uint32)[source]).cast("B")
        edges = words.offsets.to_numpy()
        later, last = 4 * ends[edges[:-1]], 4 * ends[edges[1:] - 1]
        firsts = map(vocabulary.__getitem__, word[edges[:-1]])
        return [self._first[first] + ids[a:b] for first, a, b in zip(firsts, later.tolist(), last.tolist())]

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Each text's ids as unsigned 32-bit integers; none for a null or empty text."""
        texts = list(texts)
        found = [b""] * len(texts)
        spaced = [i for i, text in enumerate(texts) if text and not _NEXT_TO_SPACE.search(text)]
        if spaced:
            for i, ids in zip(spaced, self._encode_spaced([texts[i] for i in spaced])):
                found[i] = ids
        others = sorted({i for i, text in enumerate(texts) if text} - set(spaced))
        cut = [parts(texts[i]) for i in others]
        self._learn(set(chain.from_iterable(some[1:] for some in cut)))
        for i, some in zip(others, cut):
            found[i] = self._first[some[0]] + b"".join(map(self._later.__getitem__, some[1:]))
        return found


def partwise_encoder(tokenizer_file: str) -> PartwiseEncoder:
    """This worker's encoder for a tokenizer file."""
    return worker_state(("encoder", tokenizer_file), lambda: PartwiseEncoder(tokenizer_file))


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
