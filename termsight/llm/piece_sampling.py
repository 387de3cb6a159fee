"""Sample subword segmentations from the lattice of SentencePiece pieces, and decode them without loss.

Forward filtering sums the probability of all ways to reach each character;
backward sampling then draws one piece at a time from the end, which yields
every segmentation with exactly its probability.  No piece crosses from a word
into the next space, so each word with its leading spaces is a lattice of its
own; all different words of a batch are filtered side by side, once each.
"""

from __future__ import annotations

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from termsight.llm.arrow_columns import append_columns, texts_of

SPACE_MARK = "▁"
#: A lattice takes over a hundred times the memory of its text, so texts are sampled in small slices.
SLICE_BYTES = 1 << 20
#: The words of a longer text are filtered in groups of about this many characters.
GROUP_CHARACTERS = 1 << 20
SEGMENT = re.compile(r"\n| +[^ \n]*|[^ \n]+")


class PieceLattices:
    """Filters and samples the lattices of text segments.

    Pieces are weighted by Zipf's law over their order in the vocabulary, which
    holds them by falling frequency, raised to the power ``sharpness``: larger
    values favour likelier segmentations.  Characters without a piece are
    spelled in byte pieces.  Control and unknown pieces are never produced, nor
    pieces with a space after another character.
    """

    def __init__(self, model_path: str, sharpness: float = 1.0):
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        self.size = model.get_piece_size()
        self.spelling: list[bytes] = []
        self.pieces: dict[str, int] = {}
        self.byte_pieces = np.zeros(256, dtype=np.int32)
        for number in range(self.size):
            piece = model.id_to_piece(number)
            if model.is_byte(number):
                value = int(piece[3:5], 16)
                self.byte_pieces[value] = number
                self.spelling.append(bytes([value]))
                continue
            plain = piece.replace(SPACE_MARK, " ")
            usable = not (model.is_control(number) or model.is_unknown(number) or model.is_unused(number))
            if usable and " " not in plain.lstrip(" ") and "\n" not in plain:
                self.pieces[plain] = number
            self.spelling.append(plain.encode() if usable else b"")
        self.longest = max(map(len, self.pieces))
        #: By piece id; the last one stands for "no piece".
        self.weights = np.r_[np.arange(1.0, self.size + 1) ** -sharpness, 0.0]
        self._build_prefix_tree()

    def _build_prefix_tree(self) -> None:
        """Steps from prefix to longer prefix, as sorted keys of prefix number and character number."""
        letters = sorted(set("".join(self.pieces)))
        self.letter = np.zeros(0x110000, dtype=np.int64)
        self.letter[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        self.letters = len(letters) + 1
        numbers, steps = {"": 0}, {}
        for piece in self.pieces:
            for end in range(1, len(piece) + 1):
                if piece[:end] not in numbers:
                    numbers[piece[:end]] = len(numbers)
                    steps[numbers[piece[:end - 1]] * self.letters + int(self.letter[ord(piece[end - 1])])] = numbers[piece[:end]]
        self.steps = np.array(sorted(steps))
        self.leads_to = np.array([steps[key] for key in self.steps.tolist()])
        self.piece_at = np.array([self.pieces.get(prefix, -1) for prefix in numbers], dtype=np.int32)

    def _pieces_by_end(self, codes: np.ndarray) -> np.ndarray:
        """Row ``e``, column ``n``: the piece that spells the ``n + 1`` characters before position ``e``, or -1."""
        found = np.full((len(codes) + 1, self.longest), -1, dtype=np.int32)
        letter = self.letter[codes]
        start, prefix = np.flatnonzero(letter), 0
        for length in range(self.longest):
            here = start + length
            key = prefix * self.letters + letter[here]
            step = np.minimum(np.searchsorted(self.steps, key), len(self.steps) - 1)
            known = self.steps[step] == key
            start, prefix = start[known], self.leads_to[step[known]]
            found[start + length + 1, length] = self.piece_at[prefix]
        return found

    def _filter(self, segments: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """First and last position of each segment and, by position, the pieces that end there and their summed shares.

        A line feed, which is in no piece, follows each segment and keeps it
        apart from the next.  Where no piece ends, the vocabulary's size plus
        the last character's code point stands for that character.
        """
        margin = self.longest
        codes = np.frombuffer(("\n" * margin + "\n".join(segments) + "\n").encode("utf-32-le"), dtype=np.uint32)
        lengths = np.fromiter(map(len, segments), dtype=np.int64, count=len(segments))
        first = margin + np.cumsum(lengths + 1) - lengths - 1
        pieces = self._pieces_by_end(codes)
        shares = np.ones(pieces.shape, dtype=np.float32)
        mass = np.ones(len(pieces))
        back = np.arange(1, self.longest + 1)
        by_length = np.argsort(-lengths, kind="stable")
        starts, reaching = first[by_length], np.searchsorted(-lengths[by_length], -np.arange(lengths.max(initial=0) + 1), side="right")
        for depth in range(1, len(reaching)):
            end = starts[:reaching[depth]] + depth
            before = end[:, None] - back
            sums = np.cumsum(self.weights[pieces[end]] * mass[before], axis=1)
            total = sums[:, -1]  # a view, so it follows what is set below
            unknown = np.flatnonzero(total == 0)
            if len(unknown):
                at = end[unknown]
                pieces[at, 0] = self.size + codes[at - 1]
                sums[unknown] = mass[at - 1, None] * 1e-9
            shares[end] = sums / total[:, None]
            mass[end] = total
            if depth % self.longest == 0:  # only ratios within reach of the next pieces matter
                mass[before] /= total[:, None]
                mass[end] = 1.0
        return first, first + lengths, pieces, shares

    def sample(self, texts: list[str], seeds: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """One segmentation per text: all piece ids in order, and the number of ids per text."""
        found = [SEGMENT.findall(text) for text in texts]
        per_text = np.array([len(s) for s in found], dtype=np.int64)
        segments = [s for part in found for s in part]
        place = np.arange(len(segments)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
        stream = _mixed(np.repeat(np.array(seeds, dtype=np.uint64), per_text) + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        group = np.cumsum(np.fromiter(map(len, segments), np.int64, len(segments))) // GROUP_CHARACTERS
        bounds = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(segments)]
        ids, sizes = zip(*(self._draw(segments[start:end], stream[start:end]) for start, end in pairwise(bounds)))
        ends = np.r_[0, np.cumsum(np.concatenate(sizes))][np.r_[0, np.cumsum(per_text)]]
        return np.concatenate(ids), np.diff(ends)

    def _draw(self, segments: list[str], stream: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The piece ids of each segment, drawn with its own random ``stream``, and their number per segment."""
        numbers: dict[str, int] = {}
        segment = np.array([numbers.setdefault(s, len(numbers)) for s in segments], dtype=np.int64)
        first, last, pieces, shares = self._filter(list(numbers))
        # In the order of their segments, neighbouring draws look into the same rows.
        active, drawn, step = np.argsort(segment, kind="stable"), [], 0
        stop, position = first[segment[active]], last[segment[active]]
        while len(active):
            chance = (_mixed(stream[active] + np.uint64(step)) >> np.uint64(40)).astype(np.float32) / np.float32(1 << 24)
            length = np.count_nonzero(shares[position] <= chance[:, None], axis=1)
            drawn.append((active, pieces[position, length]))
            position = position - length - 1
            left = position > stop
            active, stop, position = active[left], stop[left], position[left]
            step += 1
        sizes = np.zeros(len(stream), dtype=np.int64)
        for at, _ in drawn:
            sizes[at] += 1
        ends = np.cumsum(sizes)
        ids = np.empty(int(sizes.sum()), dtype=np.int32)
        for back, (at, piece) in enumerate(drawn, start=1):
            ids[ends[at] - back] = piece
        ids, ends = self._spell_unknown(ids, np.r_[0, ends])
        return ids, np.diff(ends)

    def _spell_unknown(self, ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``ids`` with byte pieces for characters without a piece, and the ``ends`` moved accordingly."""
        unknown = ids >= self.size
        characters = [chr(code) for code in (ids[unknown] - self.size).tolist()]
        width = np.ones(len(ids), dtype=np.int64)
        width[unknown] = [len(c.encode()) for c in characters]
        spelled = np.repeat(ids, width)
        spelled[np.repeat(unknown, width)] = self.byte_pieces[np.frombuffer("".join(characters).encode(), dtype=np.uint8)]
        return spelled, np.r_[0, np.cumsum(width)][ends]

    def decode(self, ids: list[int]) -> str:
        spelling = self.spelling
        return b"".join([spelling[i] for i in ids]).decode("utf-8", "replace")


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LOADED: dict[tuple, PieceLattices] = {}


def _lattices(name: str, sharpness: float) -> PieceLattices:
    """This worker's lattices for a shipped model file, loaded once."""
    path = SparkFiles.get(name)
    if (path, sharpness) not in _LOADED:
        _LOADED.clear()
        _LOADED[path, sharpness] = PieceLattices(path, sharpness)
    return _LOADED[path, sharpness]


def _ship_model(df: DataFrame, model_path: str) -> str:
    df.sparkSession.sparkContext.addFile(model_path)
    return model_path.rstrip("/").rsplit("/", 1)[-1]


def sample_pieces(docs: DataFrame, model_path: str, key: str = "doc_id", text: str = "text", seed: int = 0,
                  sharpness: float = 1.0) -> DataFrame:
    """``docs`` with ``piece_ids array<int>``: one sampled segmentation of every text.

    The draw depends only on ``seed`` and the row's key, so it is the same on
    every run and for any partitioning; rows that share a key and a text get
    the same pieces.  A null key is a key of its own.  Null and empty texts give
    an empty array.  An input column ``piece_ids`` is replaced.
    """
    name = _ship_model(docs, model_path)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        seeds = [xxhash.xxh64_intdigest(repr(k), seed) for k in batch.column(key).to_pylist()]
        ids, sizes = _lattices(name, sharpness).sample(texts_of(batch, text), seeds)
        return [pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)].astype(np.int32)), pa.array(ids))]

    return append_columns(docs, "piece_ids array<int>", compute, slice_bytes=SLICE_BYTES)


def decode_pieces(encoded: DataFrame, model_path: str, pieces: str = "piece_ids", text: str = "decoded") -> DataFrame:
    """``encoded`` with the text that its piece ids spell in column ``text``; a null array spells the empty text."""
    name = _ship_model(encoded, model_path)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        lattices = _lattices(name, 1.0)
        lists = batch.column(pieces)
        ids, ends = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_pylist()
        spans = zip(ends, ends[1:], lists.is_valid().to_pylist())
        return [pa.array([lattices.decode(ids[start:end].tolist() if known else []) for start, end, known in spans], pa.string())]

    return append_columns(encoded, f"`{text}` string", compute)
