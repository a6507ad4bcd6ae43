"""Sampled subword segmentations of texts, and their lossless decoding.

The pieces of a SentencePiece vocabulary span a lattice over a text: every path
through it is a way to write the text. Forward filtering sums the weights of all
paths that reach a position; backward sampling then draws a path from the end,
each piece in proportion to the weight that flows through it. The random numbers
are a hash of the seed, the document's id and the place in the text, so the same
document gets the same segmentation on any cluster and after any retry.

Pieces never continue across a single space, so the lattice falls into parts. The
distinct parts of a batch are filtered side by side, and drawing is vectorised over
all its parts.

Spaces are written as U+2581, and a leading one is added as SentencePiece does.
Characters without a piece, U+2581 itself among them, become byte pieces, so
``decode`` gives every text back unchanged. Null and empty texts have no pieces.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.columns import read
from shelfwise.llm.words import parts, tokenizer_path
from shelfwise.llm.worker import small_batches, worker_state

SPACE = "▁"
# Bytes of characters without a piece stand in the lattice as private-use letters.
BYTE_LETTER = 0xF0000
LETTER_BITS = 21
LATTICE_LETTERS = 1 << 20
SMALLEST = 1e-200


def mixed(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 hash of unsigned 64-bit integers."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Spelling(dict):
    """How each character is written in the lattice, for ``str.translate``."""

    def __init__(self, letters: set[str]):
        super().__init__({ord(" "): SPACE})
        self.letters = letters - {SPACE}

    def __missing__(self, code: int) -> str:
        letter = chr(code)
        if letter not in self.letters:
            letter = "".join(chr(BYTE_LETTER + byte) for byte in letter.encode())
        self[code] = letter
        return letter


class PieceSampler:
    """Samples and decodes segmentations with the pieces of a SentencePiece model.

    A piece weighs its share under Zipf's law, taken from its rank in the
    vocabulary, to the power of ``sharpness``: the higher it is, the more certain
    are frequent pieces.
    """

    def __init__(self, model_file: str, sharpness: float):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.bytes = {int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)}
        usual = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        # In order of score; pieces of spaces only have none and come last.
        ranked = sorted(usual, key=lambda i: (-model.get_score(i), i))
        self.pieces = {
            model.id_to_piece(i): (i, (rank + 2) ** -sharpness) for rank, i in enumerate(ranked)
        }
        self.spelling = Spelling({piece for piece in self.pieces if len(piece) == 1})
        self.text_of = {i: piece.replace(SPACE, " ").encode() for piece, (i, _) in self.pieces.items()}
        self.text_of |= {i: bytes([byte]) for byte, i in self.bytes.items()}
        rare = (len(ranked) + 2) ** -sharpness
        self.pieces |= {chr(BYTE_LETTER + byte): (i, rare) for byte, i in self.bytes.items()}
        self.longest = max(map(len, self.pieces))
        # The beginnings of all pieces, numbered, and the step that adds a letter to one of them.
        begun = ["", *sorted({piece[:i] for piece in self.pieces for i in range(1, len(piece) + 1)})]
        number = {beginning: i for i, beginning in enumerate(begun)}
        steps = np.array([number[b[:-1]] << LETTER_BITS | ord(b[-1]) for b in begun[1:]])
        self.next = np.argsort(steps) + 1
        self.steps = steps[self.next - 1]
        self.piece_at = np.array([self.pieces.get(b, (-1, 0.0))[0] for b in begun], np.int32)
        self.weight_at = np.array([self.pieces.get(b, (-1, 0.0))[1] for b in begun])

    def _edges(self, letters: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All pieces in the letters: where each starts and ends, and its number among the beginnings."""
        start, reached, found = np.arange(len(letters)), np.zeros(len(letters), np.int64), []
        for length in range(self.longest):
            inside = start + length < stop[start]
            start, reached = start[inside], reached[inside]
            step = reached << LETTER_BITS | letters[start + length]
            at = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
            known = self.steps[at] == step
            start, reached = start[known], self.next[at[known]]
            whole = self.piece_at[reached] >= 0
            found.append((start[whole], start[whole] + length, reached[whole]))
        return tuple(map(np.concatenate, zip(*found)))

    def _filter(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Forward-filter the lattices of some words side by side, letter by letter.

        Every letter has a node for the paths that end with it. Returns, for
        the edges in order of their nodes, the node's number and the share of
        its edges up to this one in one integer, the piece, and the node that
        the edge comes from (-1: the beginning); then each word's last node.
        """
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        stop = np.cumsum(lengths)
        first = np.repeat(stop - lengths, lengths)
        place = np.arange(len(letters)) - first
        # Nodes are numbered by their place in the word, so those of one place stand together.
        letter_of = np.argsort(place, kind="stable")
        node_of = np.empty_like(letter_of)
        node_of[letter_of] = np.arange(len(letters))

        start, end, piece = self._edges(letters, np.repeat(stop, lengths))
        node = node_of[end]
        order = np.argsort(node, kind="stable")
        node, start, piece = node[order], start[order], piece[order]
        origin = np.where(start > first[start], node_of[start - 1], -1)
        share, flow = self.weight_at[piece], np.empty(len(node))

        weight = np.ones(len(letters) + 1)  # the last one, at -1, is the beginning's
        nodes = np.concatenate([[0], np.cumsum(np.bincount(place))])
        edges = np.searchsorted(node, nodes)
        for at, (a, b, c, d) in enumerate(zip(nodes[:-1], nodes[1:], edges[:-1], edges[1:])):
            flow[c:d] = weight[origin[c:d]] * share[c:d]
            weight[a:b] = total = np.bincount(node[c:d] - a, flow[c:d], b - a)
            if at >= self.longest and total.min() < SMALLEST:  # only ratios among the last weights matter
                low = letter_of[a:b][total < SMALLEST]
                recent = node_of[low[:, None] - np.arange(self.longest)]
                weight[recent] /= SMALLEST

        # Sums within a node run in a fixed order, so that a word's shares never depend on its neighbours.
        opening = np.searchsorted(node, np.arange(len(letters) + 1))
        rank = np.arange(len(node)) - opening[node]
        for place_in_node in range(1, int(rank.max()) + 1):
            later = np.flatnonzero(rank == place_in_node)
            flow[later] += flow[later - 1]
        reach = (flow / flow[opening[1:] - 1][node] * 2.0**32).astype(np.int64) + (node << 32)
        return reach, self.piece_at[piece], origin, node_of[stop - 1]

    def _lattices(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """``_filter`` for any number of words, about ``LATTICE_LETTERS`` letters at a time."""
        spelled = [(" " + word).translate(self.spelling) for word in words]
        group = np.cumsum(np.fromiter(map(len, spelled), np.int64, len(spelled))) // LATTICE_LETTERS
        bounds = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(spelled)]
        found, nodes = [], 0
        for a, b in zip(bounds[:-1], bounds[1:]):
            reach, piece, origin, last = self._filter(spelled[a:b])
            origin[origin >= 0] += nodes
            found.append((reach + (nodes << 32), piece, origin, last + nodes))
            nodes = int(found[-1][0][-1] >> 32)
        return tuple(map(np.concatenate, zip(*found)))

    def sample(self, texts: list[str | None], keys: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
        """Draw one segmentation per text.

        Returns the pieces of all texts in a row, and where each text's begin.
        """
        cut = [parts(text) if text else [] for text in texts]
        counts = np.fromiter(map(len, cut), np.int64, len(cut))
        total = int(counts.sum())
        if not total:
            return np.empty(0, np.int32), np.zeros(len(cut) + 1, np.int64)
        number: dict[str, int] = defaultdict(count().__next__)
        word = np.fromiter(map(number.__getitem__, chain.from_iterable(cut)), np.int64, total)
        reach, piece, origin, last = self._lattices(list(number))
        node = last[word]
        place = np.arange(total) - np.repeat(np.cumsum(counts) - counts, counts)
        key = mixed(np.repeat(mixed(keys.astype(np.uint64) + np.uint64(seed)), counts) + place.astype(np.uint64))
        part, drawn = np.arange(total), []
        length = np.zeros(total, np.int64)
        while len(part):
            key = mixed(key)
            edge = np.searchsorted(reach, node << 32 | (key >> np.uint64(32)).astype(np.int64), "right")
            drawn.append((part, piece[edge]))
            length[part] += 1
            node = origin[edge]
            more = node >= 0
            part, node, key = part[more], node[more], key[more]
        ends = np.cumsum(length)
        pieces = np.empty(int(ends[-1]), np.int32)
        for step, (part, chosen) in enumerate(drawn, start=1):  # drawn from the end of each part
            pieces[ends[part] - step] = chosen
        starts = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)])]
        return pieces, starts

    def decode(self, pieces: list[int]) -> str:
        """The text that a segmentation stands for."""
        return b"".join(map(self.text_of.__getitem__, pieces))[1:].decode()


def piece_sampler(model_file: str, sharpness: float) -> PieceSampler:
    """This worker's sampler for a model file."""
    return worker_state(("pieces", model_file, sharpness), lambda: PieceSampler(model_file, sharpness))


def sample_pieces(docs: DataFrame, model_file: str, seed: int = 0, sharpness: float = 1.0) -> DataFrame:
    """Rows ``doc_id, piece_ids, lossless``.

    ``lossless`` tells that decoding the pieces gave the text back. Documents
    without ``doc_id`` are all drawn with the key 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = piece_sampler(model_file, sharpness)
        for batch in small_batches(batches, "text", 4 << 20):
            texts = batch.column("text").to_pylist()
            keys = batch.column("doc_id").fill_null(0).to_numpy(zero_copy_only=False)
            pieces, starts = sampler.sample(texts, keys, seed)
            lossless = [
                sampler.decode(pieces[a:b].tolist()) == (text or "")
                for text, a, b in zip(texts, starts[:-1], starts[1:])
            ]
            ids = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(pieces))
            columns = [batch.column("doc_id"), ids, pa.array(lossless)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece_ids", "lossless"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, piece_ids array<int>, lossless boolean")


def sampled_pieces_job(spark: SparkSession, folder: str) -> DataFrame:
    """One sampled segmentation of every document."""
    sampled = sample_pieces(read(spark, folder, "documents"), tokenizer_path("piece_bpe_32k.model"))
    return sampled.select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", "lossless")
