"""Exact token counts for every prefix of a text.

For byte-level BPE the tokens of a string are fixed by one rule: any two
neighbours must be a pair that the merges leave apart. So the last token of a
prefix is the one that ends there and may follow the last token of what stands
before it, and the count is that earlier prefix's count plus one. This dynamic
programme fills the counts of all prefixes of a part in one pass; a document's
counts are the sums over its parts. Token totals, budget checks and the place to
cut a text that is too long all come from these counts, without encoding any
prefix again.

Null and empty texts have no tokens. Special tokens written inside a text count
as one token, as the ``tokenizers`` library has it by default; a prefix that ends
inside one is ordinary text.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.columns import read
from shelfwise.llm.words import LONGEST_KEPT, PartCache, parts, tokenizer_path
from shelfwise.llm.worker import small_batches, worker_state

# How byte-level BPE cuts a text into words before merging; white space as Unicode defines it.
WORD = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+"""
KEPT_PAIRS = 2_000_000
KEPT_PREFIXES = 1_000_000


def byte_letters() -> dict[int, int]:
    """The letter that stands for each byte in a byte-level vocabulary, for ``str.translate``.

    Printable Latin-1 characters stand for themselves, the others for the
    letters from U+0100 on.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return {byte: byte if byte in shown else next(rest) for byte in range(256)}


class PrefixCounter:
    """Token counts of all prefixes, for a byte-level BPE file of the ``tokenizers`` library."""

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs the tasks in parallel
        import regex
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_file)
        special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        self._merge = tokenizer.model.tokenize
        self._letters = byte_letters()
        self._vocabulary = {token: token for token in tokenizer.get_vocab(with_added_tokens=False)}
        self._longest = max(map(len, self._vocabulary))
        self._special = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")
        self._words = regex.compile(WORD)
        self._spaces = regex.compile(r"\p{White_Space}{2}")
        self._pairs: dict[tuple[str, str], bool] = {}
        # Words share their beginnings: for each one, its tokens' number and the last of them.
        self._endings: dict[str, tuple[int, str]] = {}
        self._inside = PartCache(self._word)
        self._first = PartCache(self._prefixes)
        self._later = PartCache(lambda part: self._prefixes(" " + part))

    def _apart(self, pair: tuple[str, str]) -> bool:
        """Whether the merges keep two tokens apart when they stand side by side."""
        if len(self._pairs) >= KEPT_PAIRS:
            self._pairs.clear()
        tokens = [token.value for token in self._merge("".join(pair))]
        self._pairs[pair] = apart = tokens == [token for token in pair if token]
        return apart

    def _word(self, word: str) -> list[int]:
        """Counts for the prefixes of one word, by character, from one character on."""
        coded = word.encode().decode("latin-1").translate(self._letters)
        vocabulary, known, longest, endings = self._vocabulary.get, self._pairs.get, self._longest, self._endings
        if len(endings) >= KEPT_PREFIXES:
            endings.clear()
        counts, last = [0], [""]
        for end in range(1, len(coded) + 1):
            prefix = coded[:end] if end <= LONGEST_KEPT else ""
            ending = endings.get(prefix)
            if not ending:
                for start in range(end - 1, max(-1, end - longest - 1), -1):
                    token = vocabulary(coded[start:end])
                    if token:
                        pair = (last[start], token)
                        apart = known(pair)
                        if apart or apart is None and self._apart(pair):
                            ending = (counts[start] + 1, token)
                            break
                if prefix:
                    endings[prefix] = ending
            counts.append(ending[0])
            last.append(ending[1])
        if len(coded) == len(word):
            return counts[1:]
        return [counts[end] for end in accumulate(len(character.encode()) for character in word)]

    def _prefixes(self, part: str) -> array:
        """Counts for all prefixes of a part, from the empty one on."""
        counts, at = array("I", [0]), 0
        for found in self._special.finditer(part):
            # Up to its last character, a special token is text like any other.
            inside = self._plain(part[at : found.end()], counts[-1])
            counts.extend(inside[:-1])
            counts.append(counts[found.start()] + 1)
            at = found.end()
        counts.extend(self._plain(part[at:], counts[-1]))
        return counts

    def _plain(self, text: str, settled: int) -> list[int]:
        """Counts for the prefixes of ``text``, from one character on, after ``settled`` tokens."""
        counts: list[int] = []
        at = 0
        while at < len(text):
            word = self._words.match(text, at).group()
            inside, end = self._inside[word], at + len(word)
            if word in ("'re", "'ve", "'ll"):
                inside = [inside[0], 2, *inside[2:]]  # without its last letter this is two words
            counts.extend(settled + n for n in inside[len(counts) - at :])
            if end < len(text) and self._spaces.match(word):
                # Before other text, the last space of several is not joined with the rest.
                settled += inside[-2]
                if word[-1] == " ":
                    end -= 1  # it leads the next word
                else:
                    settled += self._word(word[-1])[0]
            else:
                settled += inside[-1]
            at = end
        return counts

    def prefix_counts(self, text: str | None) -> list[int]:
        """Tokens of ``text[:i]`` for every i from 0 to its length."""
        first, *later = parts(text or "")
        counts = self._first[first].tolist()
        for part in later:
            base = counts[-1]
            counts.extend(base + n for n in self._later[part][1:])
        return counts

    def measure(self, text: str | None, budget: int) -> tuple[int, int]:
        """Tokens of a text, and characters of its longest prefix with at most ``budget`` of them."""
        text = text or ""
        first, *later = parts(text)
        counted = [self._first[first], *map(self._later.__getitem__, later)]
        total = sum([counts[-1] for counts in counted])
        if total <= budget:
            return total, len(text)
        length, rest = 0, budget
        for counts in counted:
            if counts[-1] > rest:
                break
            length, rest = length + len(counts) - 1, rest - counts[-1]
        return total, length + max(i for i, count in enumerate(counts) if count <= rest)


def prefix_counter(tokenizer_file: str) -> PrefixCounter:
    """This worker's counter for a tokenizer file."""
    return worker_state(("counter", tokenizer_file), lambda: PrefixCounter(tokenizer_file))


def count_tokens(docs: DataFrame, tokenizer_file: str, budget: int) -> DataFrame:
    """Rows ``doc_id, n_bytes, n_tokens, budget_chars``.

    ``budget_chars`` tells after how many characters to cut a text so that it
    has at most ``budget`` tokens; it is the text's length if it fits.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = prefix_counter(tokenizer_file)
        for batch in small_batches(batches, "text"):
            measured = [counter.measure(text, budget) for text in batch.column("text").to_pylist()]
            columns = [
                batch.column("doc_id"),
                batch.column("n_bytes"),
                pa.array([tokens for tokens, _ in measured], pa.int64()),
                pa.array([characters for _, characters in measured], pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_tokens", "budget_chars"])

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), size.alias("n_bytes"))
    return rows.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long, budget_chars long")


def token_counts_job(spark: SparkSession, folder: str, limit: int = 512) -> DataFrame:
    """Token counts of all documents, and where to cut those over the limit."""
    counted = count_tokens(read(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"), limit)
    return counted.select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"), "budget_chars"
    )
