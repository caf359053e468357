"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on ordinary text and one on what it
compresses badly in toxic documents. Windows are the words of the whole text. One that
compresses better with the toxic dictionary than with the ordinary one speaks for
toxicity; a document is judged by its strongest window, and a table measured on the
training documents turns that distance into a probability.

A word of a few letters is too short for compressed lengths to differ. So each letter is
written as eight bytes, a hash of the word up to that letter: what compresses is a
beginning shared with a word of the dictionary, every further letter costs eight bytes,
and the end of a word counts as a letter. 'path' and 'pathetic' are different windows,
while inflected forms still share their stem.

Defined results: a text without windows (null and empty texts included) gets the
score of the weakest distance; without labelled examples of both kinds every score
is 0; repeated rows are scored alike; words of any length are read whole, those over
``PIECE_BYTES`` in pieces, so that time grows with the length of a text. Other columns
are neither read nor changed.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosewise.llm.columns import per_text
from dosewise.llm.sampling import bounded_sample

PIECE_BYTES = 24
LETTER_BYTES = 8
TRAINING_DOCUMENTS = 12_000
ORDINARY_STARTS = 250_000
ORDINARY_BYTES, TOXIC_BYTES = 4_000_000, 16_384
LEAST_DOCUMENTS, LEAST_SHARE = 3, 0.03
MATCH_BYTES = 12  # about what a window costs that a dictionary holds whole
FRAME_BYTES = 9
LEAST_SAVING = 2 * LETTER_BYTES  # less is noise and counts as nothing
_LETTERS = bytes(32 if c < 65 or 90 < c < 97 or 122 < c < 128 else c for c in range(256))


def text_windows(text: str | None) -> set[bytes]:
    """The distinct words of a text in lower case, each with a space that marks its end."""
    words = set((text or "").lower().encode("utf-8", "surrogatepass").translate(_LETTERS).split())
    return {word[i:i + PIECE_BYTES] + b" " for word in words for i in range(0, len(word), PIECE_BYTES)}


def window_starts(windows: set[bytes]) -> set[bytes]:
    return {window[:i] for window in windows for i in range(1, len(window) + 1)}


def _spelled(window: bytes) -> bytes:
    """A window as it is compressed: each letter as a hash of the window up to it."""
    return b"".join(xxhash.xxh3_64_digest(window[:i]) for i in range(1, len(window) + 1))


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    """A compressor whose search tables hold every position of the dictionary."""
    content = content or b" " * LETTER_BYTES
    size = max(14, (2 * len(content)).bit_length())
    settings = zstandard.ZstdCompressionParameters(
        window_log=size, chain_log=size, hash_log=min(size, 20), search_log=5, min_match=6, target_length=64,
        strategy=zstandard.STRATEGY_BTOPT, write_content_size=0, write_checksum=0, write_dict_id=0)
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)


def _dictionary(starts: dict[bytes, int], size: int) -> bytes:
    """The commonest word beginnings, up to ``size`` bytes, the commonest last, where matches are cheapest."""
    parts, length, held = [], 0, set()
    for start in sorted(starts, key=lambda s: (-starts[s], -len(s), s)):
        if start in held:
            continue
        length += LETTER_BYTES * len(start)
        if length > size:
            break
        parts.append(_spelled(start))
        held.update(window_starts({start}))
    return b"".join(reversed(parts))


class Distance:
    """Bytes that the toxic dictionary saves on a document's strongest window, ``LEAST_SAVING`` if none saves more.

    A window that isn't compressed at all takes ``FRAME_BYTES`` more than its letters, so its toxic length alone bounds
    what it can save. Windows are tried from the highest bound down until none can beat the best one.
    """

    def __init__(self, toxic: bytes, ordinary: bytes):
        self.toxic, self.ordinary = _compressor(toxic), _compressor(ordinary)
        self.bounds: dict[bytes, int] = {}
        self.known: dict[bytes, int] = {}

    def bound(self, window: bytes) -> int:
        if window not in self.bounds:
            if len(self.bounds) > 500_000:
                self.bounds.clear()
            spelled = _spelled(window)
            self.bounds[window] = len(spelled) + FRAME_BYTES - len(self.toxic.compress(spelled))
        return self.bounds[window]

    def window(self, window: bytes) -> int:
        if window not in self.known:
            if len(self.known) > 500_000:
                self.known.clear()
            spelled = _spelled(window)
            self.known[window] = len(self.ordinary.compress(spelled)) - len(self.toxic.compress(spelled))
        return self.known[window]

    def of(self, windows: set[bytes]) -> int:
        best = LEAST_SAVING
        for bound, window in sorted(((self.bound(w), w) for w in windows), reverse=True):
            if bound <= best:
                break
            best = max(best, self.window(window))
        return best


@dataclass
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    scores: dict[int, float]

    def score(self, distance: int) -> float:
        return self.scores[min(max(distance, min(self.scores)), max(self.scores))]


def train_dictionaries(ordinary: dict[bytes, int], toxic: dict[bytes, int]) -> tuple[bytes, bytes]:
    """The toxic and the ordinary dictionary, from the number of documents that hold each word beginning.

    The toxic one takes beginnings that the ordinary one leaves at least two letters short of a match.
    """
    common = _dictionary(ordinary, ORDINARY_BYTES)
    compressor = _compressor(common)
    new = {start: count for start, count in toxic.items()
           if len(compressor.compress(_spelled(start))) > MATCH_BYTES + LEAST_SAVING}
    return _dictionary(new, TOXIC_BYTES), common


def _calibrate(total: Counter, toxic: Counter) -> dict[int, float]:
    """Share of toxic documents at each distance, pooled where it would fall with growing distance."""
    groups: list[list] = []
    for value in range(min(total), max(total) + 1):
        groups.append([toxic[value], total[value], [value]])
        while len(groups) > 1 and groups[-2][0] * groups[-1][1] >= groups[-1][0] * groups[-2][1]:
            top = groups.pop()
            groups[-1] = [a + b for a, b in zip(groups[-1], top)]
    return {value: (hits + 0.05) / (count + 0.1) for hits, count, values in groups for value in values}


def _count_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per batch of labelled texts, the number of texts of each kind that hold a word beginning."""
    for batch in batches:
        ordinary, toxic = Counter(), Counter()
        for text, label in zip(batch["text"], batch["y"].to_pylist()):
            (toxic if label else ordinary).update(window_starts(text_windows(text.as_py())))
        starts = list(ordinary.keys() | toxic.keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(starts, pa.binary()), *(pa.array([c[s] for s in starts], pa.int64()) for c in (ordinary, toxic))],
            ["start", "ordinary", "toxic"])


def fit_toxicity(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 label_column: str = "toxic", limit: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Trains on about ``limit`` of the labelled documents, chosen by a hash of their ids.

    Texts stay on the executors; the driver gets the commonest word beginnings and a table of distances.
    """
    known = labels.where(F.col(label_column).isNotNull()).select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("y"))
    known = bounded_sample(known.dropDuplicates(["id"]), "id", limit)
    examples = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(known, "id").select("text", "y")
    sizes = {row.y: row["count"] for row in examples.groupBy("y").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel(b"", b"", {0: 0.0})
    starts = (examples.mapInArrow(_count_starts, "start binary, ordinary long, toxic long")
              .groupBy("start").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")))
    least = max(LEAST_DOCUMENTS, LEAST_SHARE * sizes[1])
    starts = starts.where((F.col("ordinary") > 1) | (F.col("toxic") >= least))
    rows = starts.orderBy(F.desc(F.greatest("ordinary", "toxic")), "start").limit(ORDINARY_STARTS).toArrow().to_pydict()
    toxic, ordinary = train_dictionaries(
        {start: count for start, count in zip(rows["start"], rows["ordinary"]) if count > 1},
        {start: count for start, count in zip(rows["start"], rows["toxic"]) if count >= least})
    measured = examples.select("y", _distances(toxic, ordinary)("text").distance.alias("distance"))
    total, hits = Counter(), Counter()
    for row in measured.groupBy("distance").agg(F.count("*").alias("n"), F.sum("y").alias("hits")).collect():
        total[row.distance], hits[row.distance] = row.n, row.hits
    return ToxicityModel(toxic, ordinary, _calibrate(total, hits))


def _distances(toxic: bytes, ordinary: bytes) -> Callable[[Column], Column]:
    state: list[Distance] = []

    def measure(text):
        if not state:
            state.append(Distance(toxic, ordinary))
        return (state[0].of(text_windows(text)),)

    return per_text(measure, {"distance": "int"})


def toxicity(model: ToxicityModel) -> Callable[[Column], Column]:
    """Column function: probability that a text is toxic, in a struct with field ``score``."""
    state: list[Distance] = []

    def score(text):
        if not state:
            state.append(Distance(model.toxic, model.ordinary))
        return (model.score(state[0].of(text_windows(text))),)

    return per_text(score, {"score": "double"})


def drop_toxic(documents: DataFrame, model: ToxicityModel, text_column: str = "text", threshold: float = 0.7) -> DataFrame:
    """The documents scored below ``threshold``, with their columns as they are."""
    return (documents.select(F.struct("*").alias("document"))
            .where(toxicity(model)(F.col(f"document.{text_column}")).score < threshold).select("document.*"))
