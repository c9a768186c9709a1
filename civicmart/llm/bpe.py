"""Byte-level BPE encoding and decoding with a public vocabulary of ranks.

Texts are cut into pre-tokens without regular expressions: an array holds each code point's
class, each class stands for a function from the scanner's last state to its next, and these
functions are composed, which can be done for all positions at once since composition is
associative. Pairs of neighbouring functions already compose to constants, so one step gives
every state. The boundaries follow from each state and its neighbours.

The resulting slices are merged by rank and kept in a bounded cache. Ids are little-endian
unsigned 32-bit integers.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from civicmart.llm.codepoints import LETTER, NONE, NUMBER, OTHER, SPACE, WHITE, Texts, chunks, classes
from civicmart.llm.models import kept

NO_PAIR = 1 << 62
CACHED = 64 << 20  # bytes of slices kept per process, with what Python needs to hold them
OVERHEAD = 200  # bytes for each slice, its ids and their entry

# An apostrophe that can open a contraction has a state of its own. It does so unless it
# continues a run of other characters or follows a plain space, which the run takes in.
OPEN, APOSTROPHE = 6, 7  # a state, and the one function that is not constant


def _compositions() -> np.ndarray:
    """[g, f]: the function that applies f and then g. Functions 0 to 6 always give the state
    of their number."""
    table = np.repeat(np.arange(8, dtype=np.uint8)[:, None], 8, axis=1)
    table[APOSTROPHE, :] = OPEN
    table[APOSTROPHE, [OTHER, OPEN, SPACE, APOSTROPHE]] = OTHER
    return table


def _starts() -> np.ndarray:
    """[before, state, after]: whether a pre-token starts at a code point with this state."""
    table = np.zeros((7, 7, 7), bool)
    run = {LETTER: LETTER, NUMBER: NUMBER, OTHER: OTHER, OPEN: OTHER}
    for before in range(7):
        for state in range(1, 7):
            for after in range(7):
                if state in (SPACE, WHITE):
                    # The last white space before a word stands alone or joins the word.
                    last = after not in (SPACE, WHITE, NONE)
                    table[before, state, after] = last or before not in (SPACE, WHITE)
                else:
                    table[before, state, after] = before != SPACE and run.get(before) != run[state]
    return table


COMPOSE, STARTS = _compositions(), _starts()


def pretokens(texts: Texts) -> np.ndarray:
    """Code point offsets at which pre-tokens start."""
    codes, bounds = texts.codes, texts.bounds
    if not len(codes):
        return np.zeros(0, np.int64)
    full = np.flatnonzero(np.diff(bounds))
    first, last = bounds[full], bounds[full + 1] - 1
    step = classes()[codes]
    step[codes == 0x27] = APOSTROPHE
    before = np.empty_like(step)
    before[1:] = step[:-1]
    before[first] = NONE
    state = COMPOSE[step, before]
    before[1:] = state[:-1]
    before[first] = NONE
    after = np.empty_like(state)
    after[:-1] = state[1:]
    after[last] = NONE
    starts = STARTS[before, state, after]
    # Contractions: 's 't 'm 'd and 're 've 'll. What follows them starts anew.
    at = np.flatnonzero((state == OPEN) & (after == LETTER))
    room = last[np.searchsorted(last, at)] - at
    near = lambda k: np.where(room >= k, codes[np.minimum(at + k, len(codes) - 1)], 0)
    one, two = near(1), near(2)
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = (np.isin(one, [ord("r"), ord("v")]) & (two == ord("e"))) | ((one == ord("l")) & (two == ord("l")))
    for found, size in ((short, 2), (long, 3)):
        starts[at[found] + 1] = False
        ends = at[found & (room >= size)] + size
        starts[ends[state[ends] == LETTER]] = True
    return np.flatnonzero(starts)


class Merger(dict):
    """Packed ids of byte slices, merged when first asked for."""

    def __init__(self, vocabulary: bytes):
        super().__init__()
        self.held = 0
        self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, vocabulary.splitlines())}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token

    def __missing__(self, piece: bytes) -> bytes:
        if self.held >= CACHED:
            self.clear()
            self.held = 0
        whole = self.ranks.get(piece)
        ids = [whole] if whole is not None else self.merged(piece)
        packed = self[piece] = np.array(ids, "<u4").tobytes()
        self.held += len(piece) + len(packed) + OVERHEAD
        return packed

    def merged(self, piece: bytes) -> list[int]:
        """Ids after merging the pair of lowest rank, the leftmost first, while there is one."""
        if len(piece) > 100:
            return self._merged_long(piece)
        ranks, get = self.ranks, self.ranks.get
        parts = [piece[i : i + 1] for i in range(len(piece))]
        pairs = [get(piece[i : i + 2], NO_PAIR) for i in range(len(piece) - 1)]
        while pairs and (low := min(pairs)) != NO_PAIR:
            i = pairs.index(low)
            parts[i] += parts.pop(i + 1)
            del pairs[i]
            if i < len(pairs):
                pairs[i] = get(parts[i] + parts[i + 1], NO_PAIR)
            if i:
                pairs[i - 1] = get(parts[i - 1] + parts[i], NO_PAIR)
        return [ranks[part] for part in parts]

    def _merged_long(self, piece: bytes) -> list[int]:
        """The same with a heap, so that the time grows with n log n."""
        ranks, n = self.ranks, len(piece)
        ends, starts = list(range(1, n + 1)), list(range(-1, n))  # of each part, and of the part before
        pairs = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(piece[i : i + 2])) is not None]
        heapq.heapify(pairs)
        while pairs:
            _, a, end = heapq.heappop(pairs)
            middle = ends[a]
            if not middle or middle == n or ends[middle] != end:
                continue  # one of its parts has been merged since
            ends[a], ends[middle] = end, 0
            if end < n:
                starts[end] = a
                if (r := ranks.get(piece[a : ends[end]])) is not None:
                    heapq.heappush(pairs, (r, a, ends[end]))
            if (b := starts[a]) >= 0 and (r := ranks.get(piece[b:end])) is not None:
                heapq.heappush(pairs, (r, b, end))
        ids, a = [], 0
        while a < n:
            ids.append(ranks[piece[a : ends[a]]])
            a = ends[a]
        return ids

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Each text's packed ids."""
        for part in chunks(texts):
            starts = pretokens(part)
            cuts = np.append(part.leads[starts], len(part.data)).tolist()
            data, places = part.data, np.searchsorted(starts, part.bounds).tolist()
            pieces = [data[a:b] for a, b in zip(cuts, cuts[1:])]
            packed = list(map(self.__getitem__, pieces))
            for a, b in zip(places, places[1:]):
                yield b"".join(packed[a:b])

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def ends(self, ids: bytes) -> bytes:
        """Byte offset at which each token ends in the decoded text, packed like the ids."""
        return np.cumsum([len(self.tokens[i]) for i in np.frombuffer(ids, "<u4").tolist()]).astype("<u4").tobytes()


def merger(vocabulary: bytes) -> Merger:
    """This process's merger for a vocabulary, kept from task to task."""
    return kept(("merger", hashlib.sha256(vocabulary).digest()), lambda: Merger(vocabulary))


class Tokenizer:
    """Column functions for one vocabulary file (base64 token and rank on each line).

    The driver reads the file, which is under a few MB, and sends it to the executors.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
        with open(path, "rb") as file:
            self.vocabulary = spark.sparkContext.broadcast(file.read())

    def encode(self, text: Column) -> Column:
        """(ids, ends): the packed ids of a text and the byte offsets at which the tokens end.
        A null text counts as empty."""
        shared = self.vocabulary

        def run(texts: pa.Array) -> pa.Array:
            m = merger(shared.value)
            ids = list(m.encode(texts))
            return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(list(map(m.ends, ids)), pa.binary())], ["ids", "ends"])

        return arrow_udf(run, "struct<ids:binary,ends:binary>")(F.coalesce(text, F.lit("")))

    def decode(self, ids: Column) -> Column:
        """The bytes that packed ids stand for; null for null."""
        shared = self.vocabulary

        def run(packed: pa.Array) -> pa.Array:
            m = merger(shared.value)
            return pa.array([None if x is None else m.decode(x) for x in packed.to_pylist()], pa.binary())

        return arrow_udf(run, "binary")(ids)

    def round_trip(self, text: Column) -> Column:
        """(n_tokens, ids_sha256, decoded_sha256) of a text encoded and decoded again, without
        moving the ids out of the task."""
        shared = self.vocabulary

        def run(texts: pa.Array) -> pa.Array:
            m = merger(shared.value)
            sizes, encoded, decoded = [], [], []
            for ids in m.encode(texts):
                sizes.append(len(ids) // 4)
                encoded.append(hashlib.sha256(ids).hexdigest())
                decoded.append(hashlib.sha256(m.decode(ids)).hexdigest())
            return pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), pa.array(encoded, pa.string()), pa.array(decoded, pa.string())],
                ["n_tokens", "ids_sha256", "decoded_sha256"],
            )

        return arrow_udf(run, "struct<n_tokens:long,ids_sha256:string,decoded_sha256:string>")(F.coalesce(text, F.lit("")))


def digest(docs: DataFrame, path: str | None = None) -> DataFrame:
    """doc_id, number of tokens, and the hashes of the ids and of the decoded bytes."""
    tokenizer = Tokenizer(docs.sparkSession, path)
    return docs.select("doc_id", tokenizer.round_trip(F.col("text")).alias("t")).select("doc_id", "t.*")
