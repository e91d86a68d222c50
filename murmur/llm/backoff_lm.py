"""Log-probabilities of texts under a weighted backoff automaton over words.

A state is the end of a history, at most two words long.  Its arcs carry the
words that followed that history in the training texts, and a failure arc leads
to the state of the shorter history.  The weight of an arc mixes the history's
own counts with the chance after the shorter history; the weight of a failure
arc is what the history leaves to words it has not met.  A text is scored in one
pass from left to right, which carries the state along: it takes the word's arc,
or failure arcs until a state has one, and adds up their weights.

Both weights follow from the counts of word runs, so the automaton is never
built in one place.  Texts are gathered into chunks of about ``CHUNK_TOKENS``
tokens.  A chunk sends each different run of one to three words once, with its
count, to the part of the hash range where equal runs of all chunks meet, and
gets the counts of the whole corpus back in the same order: the arcs that its
texts can pass.  Parts and chunks keep their size as the corpus grows, and each
length of runs is sent, summed and looked up by itself to keep workers small.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.llm.tables import stored
from murmur.llm.wordstream import mix, row_slices, text_bytes, word_hashes

CHUNK_TOKENS = 1 << 20
# Tokens of the corpus for each part of the hash range.
PART_TOKENS = 1 << 20
ADDED = 0.1
# How many observations the chance after the shorter history is worth, for histories of one and two words.
PRIOR = (2000.0, 10.0)
END = np.uint64(0x5851F42D4C957F2D)
# Bits of the names of runs: words are told apart by 64.  With 56 for longer runs, one in 70,000 shares its
# count with another once there are a million million of them.
RUN_BITS = (64, 56, 56)
# Tokens whose arcs are laid out as Python numbers at a time.
STEP_TOKENS = 1 << 16


def token_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's words and one end token, and the rows' offsets among them."""
    words, at = word_hashes(data, bounds)
    return np.insert(words, at[1:], END), at + np.arange(len(at))


def _pack(values: np.ndarray) -> bytes:
    """64-bit numbers, compressed byte by byte of equal weight."""
    planes = np.ascontiguousarray(values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpack(packed: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 8 * n, codec="zstd", asbytes=True), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view(np.uint64).ravel()


def _pack_sorted(values: np.ndarray) -> bytes:
    return _pack(np.diff(values, prepend=np.uint64(0)))


def _unpack_sorted(packed: bytes, n: int) -> np.ndarray:
    return np.cumsum(_unpack(packed, n), dtype=np.uint64)


def word_runs(tokens: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For one, two and three words: the names of all runs of that length, and the places where they end.

    Runs stay inside their row."""
    yield tokens, np.arange(len(tokens))
    turn = np.arange(len(tokens)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    names = tokens
    for order in (1, 2):
        ends = np.flatnonzero(turn >= order)
        longer = np.zeros(len(tokens), dtype=np.uint64)
        longer[ends] = mix(mix(names[ends - 1] + np.uint64(order)) + tokens[ends])
        names = longer
        yield names[ends] >> np.uint64(64 - RUN_BITS[order]), ends


def backoff_arcs(
    runs: Iterable[tuple[np.ndarray, np.ndarray]], n_tokens: int, room: float, prior: tuple[float, float] = PRIOR
) -> tuple[np.ndarray, np.ndarray]:
    """Weights, to base 10, of the arcs that each token can take, from the counts of the runs that end there.

    ``runs`` gives counts and places for one, two and three words.  Row k of the first
    result holds the token's arc from the state of the k words before it (nan: there is none), row k of the
    second the failure arc of that state."""
    arcs, failures = np.full((3, n_tokens), np.nan), np.zeros((3, n_tokens))
    shorter = chance = np.zeros(n_tokens)
    for order, (counts, ends) in enumerate(runs):
        if order == 0:
            chance = (counts + ADDED) / room
            arcs[0] = np.log10(chance)
            shorter = counts
            continue
        worth, history = prior[order - 1], shorter[ends - 1]
        chance[ends] = (counts + worth * chance[ends]) / (history + worth)
        arcs[order, ends] = np.where(counts > 0, np.log10(chance[ends]), np.nan)
        failures[order, ends] = np.log10(worth / (history + worth))
        shorter = np.zeros(n_tokens)
        shorter[ends] = counts
    return arcs, failures


def traverse(arcs: np.ndarray, failures: np.ndarray, lengths: Iterable[int]) -> list[float]:
    """Log-probability of each text: the weights of the arcs on its way through the automaton."""
    columns = (*arcs, *failures[1:])
    blocks = (zip(*(c[a : a + STEP_TOKENS].tolist() for c in columns)) for a in range(0, arcs.shape[1], STEP_TOKENS))
    steps = (step for block in blocks for step in block)
    totals = []
    for length in lengths:
        total, state = 0.0, 0  # the state is named by its number of words
        for from_none, from_one, from_two, fail_one, fail_two in islice(steps, length):
            if state == 2:
                if from_two == from_two:
                    total += from_two
                    continue
                total += fail_two
                state = 1
            if state == 1:
                if from_one == from_one:
                    total += from_one
                    state = 2
                    continue
                total += fail_one
            total += from_none
            state = 1
        totals.append(total)
    return totals


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks of texts: their ids and lengths, and their tokens as places in a sorted list of words."""
    held: list[tuple] = []

    def chunk() -> pa.RecordBatch:
        words, places = np.unique(np.concatenate([h[0] for h in held]), return_inverse=True)
        lengths, rows = np.concatenate([h[1] for h in held]), pa.Table.from_batches([h[2] for h in held]).combine_chunks()
        trained = rows["trained"].to_numpy()
        whole = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
        column = lambda name: pa.concat_arrays(rows[name].chunks)
        return pa.RecordBatch.from_arrays(
            [
                whole(column("id")),
                whole(column("scored")),
                whole(column("trained")),
                whole(pa.array(lengths)),
                pa.array([len(places)]),
                pa.array([int(lengths[trained].sum())]),
                pa.array([len(words)]),
                pa.array([_pack_sorted(words)], pa.binary()),
                pa.array([_pack(places)], pa.binary()),
            ],
            names=["ids", "scored", "trained", "lengths", "n_tokens", "n_trained", "n_words", "words", "places"],
        )

    for batch in batches:
        data, bounds = text_bytes(batch.column(0))
        rest = pa.RecordBatch.from_arrays(batch.columns[1:], names=["id", "scored", "trained"])
        for a, b in row_slices(bounds):
            tokens, at = token_hashes(data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a])
            held.append((tokens, np.diff(at), rest.slice(a, b - a)))
            if sum(len(h[0]) for h in held) >= CHUNK_TOKENS:
                yield chunk()
                held = []
    if held:
        yield chunk()


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """Rows by column name, lists as Arrow arrays."""
    lists = [pa.types.is_list(field.type) for field in batch.schema]
    for i in range(len(batch)):
        cells = [column[i].values if listed else column[i].as_py() for column, listed in zip(batch.columns, lists, strict=True)]
        yield dict(zip(batch.schema.names, cells, strict=True))


def _tokens(row: dict) -> np.ndarray:
    return _unpack_sorted(row["words"], row["n_words"])[_unpack(row["places"], row["n_tokens"]).astype(np.int64)]


def _send(parts: int):
    """Each chunk's different runs and their counts in its training texts.

    Runs of each length have ``parts`` parts of the hash range to themselves."""
    edges = [np.array([(part << bits) // parts for part in range(1, parts)], dtype=np.uint64) for bits in RUN_BITS]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in _rows(batch):
                lengths, asks = row["lengths"].to_numpy(), row["scored"].true_count > 0
                learnt = np.repeat(row["trained"].to_numpy(zero_copy_only=False), lengths)
                for order, (names, ends) in enumerate(word_runs(_tokens(row), lengths)):
                    names, at = np.unique(names, return_inverse=True)
                    counts = np.bincount(at, weights=learnt[ends], minlength=len(names)).astype(np.int64)
                    cuts = [0, *np.searchsorted(names, edges[order]).tolist(), len(names)]
                    filled = [(part, a, b) for part, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if a < b]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([order * parts + part for part, _, _ in filled], pa.int64()),
                            pa.array([row["chunk"]] * len(filled), pa.int64()),
                            pa.array([asks] * len(filled), pa.bool_()),
                            pa.array([b - a for _, a, b in filled], pa.int64()),
                            pa.array([_pack_sorted(names[a:b]) for _, a, b in filled], pa.binary()),
                            pa.array([_pack(counts[a:b]) for _, a, b in filled], pa.binary()),
                        ],
                        names=["part", "chunk", "asks", "n", "runs", "counts"],
                    )

    return send


def _groups(batches: Iterator[pa.RecordBatch], name: str) -> Iterator[list[dict]]:
    """Rows that follow each other with the same value of a column."""
    held: list[dict] = []
    for batch in batches:
        for row in _rows(batch):
            if held and held[0][name] != row[name]:
                yield held
                held = []
            held.append(row)
    if held:
        yield held


def _answer(parts: int):
    """Counts in the whole corpus of the runs that each chunk sent, in their order, and the number of different words."""

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _groups(batches, "part"):
            names = np.concatenate([_unpack_sorted(r["runs"], r["n"]) for r in rows])
            names, at = np.unique(names, return_inverse=True)
            counts = np.concatenate([_unpack(r["counts"], r["n"]) for r in rows])
            sums = np.bincount(at, weights=counts).astype(np.int64)
            words = int((sums > 0).sum()) if rows[0]["part"] < parts else 0
            past = np.cumsum([r["n"] for r in rows])
            found = [(r, sums[at[b - r["n"] : b]]) for r, b in zip(rows, past.tolist(), strict=True) if r["asks"]]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([r["chunk"] for r, _ in found] + [None], pa.int64()),
                    pa.array([r["part"] for r, _ in found] + [None], pa.int64()),
                    pa.array([r["n"] for r, _ in found] + [words], pa.int64()),
                    pa.array([_pack(n) for _, n in found] + [None], pa.binary()),
                ],
                names=["chunk", "part", "n", "counts"],
            )

    return answer


def _score(parts: int, total: int, room: float, prior: tuple[float, float]):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, *answers in _groups(batches, "chunk"):
            lengths, tokens = chunk["lengths"].to_numpy(), _tokens(chunk)

            def counted() -> Iterator[tuple[np.ndarray, np.ndarray]]:
                for order, (names, ends) in enumerate(word_runs(tokens, lengths)):
                    found = [_unpack(a["counts"], a["n"]) for a in answers if a["part"] // parts == order]
                    counts = np.concatenate([np.zeros(0), *found])
                    yield counts[np.unique(names, return_inverse=True)[1]], ends

            runs = counted()
            ones, places = next(runs)
            starts = np.cumsum(lengths) - lengths
            base = np.add.reduceat(np.log10((ones + ADDED) / room), starts)
            known = np.add.reduceat((ones > 0).astype(np.int64), starts)
            arcs, failures = backoff_arcs(chain([(ones, places)], runs), len(tokens), room, prior)
            path = traverse(arcs, failures, lengths.tolist())
            rows = pa.RecordBatch.from_arrays(
                [chunk["ids"], *map(pa.array, (lengths, known, np.full(len(lengths), total), base, path))],
                names=["id", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
            )
            yield rows.filter(chunk["scored"])

    return score


def score_texts(
    docs: DataFrame,
    training: DataFrame | Column,
    id_column: str = "doc_id",
    text_column: str = "text",
    prior: tuple[float, float] = PRIOR,
) -> DataFrame:
    """Score every text of ``docs`` with a model of the texts in ``training``.

    ``training`` is a DataFrame, or a condition that holds for the rows of
    ``docs`` to learn from; then each text is read once.  Words are split at
    white space, A-Z count as a-z, and every text ends with one end token; null
    is the empty text.  ``base_score`` adds up the words' own log-probabilities
    with ``ADDED`` on every count; ``score`` follows the automaton.  Without
    training texts, both are that of an empty vocabulary.
    Returns (id, n_tokens, n_known, train_tokens, base_score, score)."""
    within = isinstance(training, Column)
    learnt = F.coalesce(training, F.lit(False)) if within else F.lit(False)
    rows = docs.select(
        F.col(text_column).alias("text"), F.col(id_column).alias("id"), F.lit(True).alias("scored"), learnt.alias("trained")
    )
    id_type = rows.schema["id"].dataType
    if not within:
        others = training.select(F.col(text_column), F.lit(None).cast(id_type), F.lit(False), F.lit(True))
        rows = rows.union(others)
    chunks = rows.mapInArrow(
        _gather,
        f"ids array<{id_type.simpleString()}>, scored array<boolean>, trained array<boolean>, lengths array<long>, "
        "n_tokens long, n_trained long, n_words long, words binary, places binary",
    )
    chunks = stored(chunks.withColumn("chunk", F.monotonically_increasing_id()), "text-chunks")
    size, total, n_chunks = chunks.agg(
        F.coalesce(F.sum("n_tokens"), F.lit(0)), F.coalesce(F.sum("n_trained"), F.lit(0)), F.count(F.lit(1))
    ).first()

    parts = size // PART_TOKENS + 1
    sent = chunks.drop("ids").mapInArrow(_send(parts), "part long, chunk long, asks boolean, n long, runs binary, counts binary")
    sent = sent.repartition(len(RUN_BITS) * parts, "part").sortWithinPartitions("part")
    answers = stored(sent.mapInArrow(_answer(parts), "chunk long, part long, n long, counts binary"), "run-counts")
    vocabulary = answers.where("chunk is null").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]

    asking = chunks.where(F.exists("scored", lambda s: s)).withColumn("part", F.lit(-1).cast("long"))
    met = asking.unionByName(answers.where("chunk is not null"), allowMissingColumns=True)
    met = met.repartition(max(n_chunks, 1), "chunk").sortWithinPartitions("chunk", "part")
    return met.mapInArrow(
        _score(parts, total, total + ADDED * (vocabulary + 1), prior),
        f"id {id_type.simpleString()}, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )
