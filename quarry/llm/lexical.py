"""Ranked lexical search by pipelined term partitioning.

The terms of all queries are dealt to owner stages by how many documents hold
them, rarest first. Bundles of queries travel through the stages: each stage
joins a bundle with the postings of its own terms, adds their integer
contributions to the bundle's sparse document accumulators and hands it on. An
accumulator that even the best match of all later terms cannot lift into a
query's best documents is dropped on the way; that changes no result. Documents
lie in blocks, and bundles visit every block, so no task holds more than one
bundle's accumulators of one block.
"""

from __future__ import annotations

import math
import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.config import ship_by_value, shuffle_partitions
from quarry.llm.staging import staged, text_or_empty

#: Owner stages that a bundle passes through, queries in a bundle, and documents in a block at most.
STAGES, BUNDLE, BLOCK = 4, 128, 8_192
#: Terms of queries that one pass over the documents looks for, some 50 MB; more queries take more passes.
MAX_TERMS = 500_000
#: No term adds more than its weight times this to a score.
MOST_PER_WEIGHT = 1_000_000

#: Letters and digits, with A-Z in lower case; every other ASCII character parts terms.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: str) -> list[bytes]:
    """The terms of a text in order: runs of letters, digits and characters beyond ASCII."""
    return text.encode("utf-8", "surrogatepass").translate(_PLAIN).split()


@dataclass(frozen=True)
class Queries:
    """One pass's queries as flat arrays, a row per query and different term, by query."""

    vocabulary: dict[bytes, int]
    query: np.ndarray  # position in the pass
    term: np.ndarray
    times: np.ndarray

    @classmethod
    def read(cls, texts: list[str]) -> Queries:
        vocabulary: dict[bytes, int] = {}
        rows = [(i, vocabulary.setdefault(t, len(vocabulary)), n)
                for i, text in enumerate(texts) for t, n in Counter(terms(text)).items()]
        return cls(vocabulary, *np.array(rows, np.int64).reshape(-1, 3).T)


def find_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``id``, ``length`` (terms with repeats) and the known ``terms`` with their ``counts``, for every document."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, found, counts = [], [], []
            for text in batch.column(1).to_pylist():
                own = terms(text)
                known = Counter(filter(vocabulary.__contains__, own))
                lengths.append(len(own))
                found.append([vocabulary[t] for t in known])
                counts.append(list(known.values()))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(lengths, pa.int64()), pa.array(found, pa.list_(pa.int32())),
                pa.array(counts, pa.list_(pa.int32()))], ["id", "length", "terms", "counts"])

    return docs.mapInArrow(find, "id long, length long, terms array<int>, counts array<int>")


def _flat(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column, and the row that each belongs to."""
    column = column.combine_chunks()
    return (column.flatten().to_numpy(zero_copy_only=False),
            np.repeat(np.arange(len(column)), column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)))


def _best(scores: np.ndarray, top: int, later: int) -> np.ndarray:
    """Positions in one query's scores that may still be among its ``top`` when ``later`` can be added."""
    on = np.flatnonzero(scores)
    if len(on) <= top:
        return on
    floor = np.partition(scores[on], len(on) - top)[len(on) - top]
    return on[scores[on] + later >= floor]


def _rank(found: Queries, hits: DataFrame, documents: int, total_length: int, top: int, stages: int) -> DataFrame:
    """``query``, ``id`` and ``score`` of the ``top`` best documents of every query in every block."""
    session, size = hits.sparkSession, len(found.vocabulary)
    held = np.zeros(size, np.int64)
    for r in hits.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[r.term] = r["count"]
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    order = np.argsort(held, kind="stable")
    owner = np.empty(size, np.int64)  # each stage gets the same number of postings, about
    owner[order] = np.minimum(np.cumsum(held[order]) * stages // max(1, held.sum() + 1), stages - 1)
    later = np.zeros((stages, int(found.query.max(initial=-1)) + 1), np.int64)  # what stages behind a stage can add
    for stage in range(stages):
        behind = owner[found.term] > stage
        np.add.at(later[stage], found.query[behind], (weight[found.term] * found.times)[behind] * MOST_PER_WEIGHT)
    bundles = -(-later.shape[1] // BUNDLE)
    partitions = shuffle_partitions(session)
    blocks = max(-(-documents // BLOCK), min(3 * partitions, -(-documents // 512)), 1)

    def postings(stage: int) -> DataFrame:
        """The stage's part of every document, once for each bundle that may need it."""
        def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                table = pa.Table.from_batches([batch])
                term, row = _flat(table["terms"])
                count = _flat(table["counts"])[0]
                for bundle in range(bundles):
                    wanted = np.zeros(size, bool)
                    wanted[found.term[(found.query // BUNDLE == bundle) & (owner[found.term] == stage)]] = True
                    chosen = wanted[term]
                    lengths = np.bincount(row[chosen], minlength=len(table))
                    rows = np.flatnonzero(lengths)
                    starts = pa.array(np.concatenate(([0], np.cumsum(lengths[rows]))), pa.int32())
                    part = table.select(["block", "id", "m"]).take(rows)
                    yield from part.append_column("terms", pa.ListArray.from_arrays(starts, pa.array(term[chosen]))).append_column(
                        "counts", pa.ListArray.from_arrays(starts, pa.array(count[chosen]))).append_column(
                        "bundle", pa.array(np.full(len(rows), bundle, np.int32))).to_batches()

        m = F.expr(f"100 - 75 + ((75 * length * {documents}) div {max(1, total_length)})")
        blocked = hits.where("size(terms) > 0").select(
            F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), "id", m.alias("m"), "terms", "counts")
        return blocked.mapInArrow(own, "block int, id long, m long, terms array<int>, counts array<int>, bundle int")

    def add(stage: int):
        def contribute(key: tuple[pa.Scalar, ...], carried: pa.Table, part: pa.Table) -> pa.Table:
            block, bundle = (k.as_py() for k in key)
            term, row = _flat(part["terms"])
            count, m = _flat(part["counts"])[0].astype(np.int64), part["m"].to_numpy()
            known, carrier = _flat(carried["ids"])
            ids = np.unique(np.concatenate((known, part["id"].to_numpy())))
            first = bundle * BUNDLE
            scores = np.zeros((min(BUNDLE, later.shape[1] - first), len(ids)), np.int64)
            scores[carried["query"].to_numpy()[carrier] - first, np.searchsorted(ids, known)] = _flat(carried["scores"])[0]
            value = weight[term] * (1_000_000_000 * count // (1_000 * count + 8 * m[row]))
            at = np.searchsorted(ids, part["id"].to_numpy())[row]
            in_order = np.argsort(term, kind="stable")
            term, at, value = term[in_order], at[in_order], value[in_order]
            own = (found.query // BUNDLE == bundle) & (owner[found.term] == stage)
            for query, t, times in zip(found.query[own], found.term[own], found.times[own], strict=True):
                begin, end = np.searchsorted(term, (t, t + 1))
                np.add.at(scores[query - first], at[begin:end], value[begin:end] * times)
            kept = [_best(s, top, int(later[stage, first + i])) for i, s in enumerate(scores)]
            if stage == stages - 1:  # of equal scores the smaller id, and ids are in order
                kept = [np.sort(k[np.lexsort((k, -s[k]))][:top]) for k, s in zip(kept, scores, strict=True)]
            rows = [(first + i, ids[k], s[k]) for i, (k, s) in enumerate(zip(kept, scores, strict=True)) if len(k)]
            return pa.table({
                "block": pa.array([block] * len(rows), pa.int32()), "bundle": pa.array([bundle] * len(rows), pa.int32()),
                "query": pa.array([q for q, _, _ in rows], pa.int32()),
                "ids": pa.array([i for _, i, _ in rows], pa.list_(pa.int64())),
                "scores": pa.array([s for _, _, s in rows], pa.list_(pa.int64()))})
        return contribute

    schema = "block int, bundle int, query int, ids array<long>, scores array<long>"
    carried = session.createDataFrame([], schema)
    for stage in range(stages):
        carried = (carried.groupBy("block", "bundle").cogroup(postings(stage).groupBy("block", "bundle"))
                   .applyInArrow(add(stage), schema))
    return carried.select("query", F.inline(F.arrays_zip(F.col("ids").alias("id"), F.col("scores").alias("score"))))


def rank_documents(docs: DataFrame, queries: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   query_id_col: str = "item_id", query_text_col: str = "text", top: int = 10, stages: int = STAGES,
                   max_terms: int = MAX_TERMS) -> DataFrame:
    """The ``top`` best documents of every query: ``query_id_col``, ``rank`` (from 1), ``id_col`` and ``score``.

    Terms are runs of letters, digits and characters beyond ASCII; only A-Z are
    lower-cased. A rare term weighs more than a usual one, repeats in a document
    count less and less, and in long documents a term counts less; repeats in a
    query count each time. All scores are whole numbers. Equal scores rank by
    ascending id, and documents with score 0 are left out.

    Null and empty texts hold no term: such documents count nowhere, such
    queries find nothing. Ids of documents are whole numbers; rows without one
    are passed over, and rows that share one add up their scores. Repeated rows
    of ``queries`` count once; a query without an id is answered without one.
    Other columns are not read.
    """
    ship_by_value(sys.modules[__name__])
    asked = staged(queries.select(F.col(query_id_col).alias("query_id"), text_or_empty(query_text_col).alias("text")).distinct()
                   .withColumn("size", F.size(F.split("text", r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"))), "queries")
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), text_or_empty(text_col).alias("text"))
    passes = max(1, math.ceil((asked.agg(F.sum("size")).first()[0] or 0) / max_terms))
    ranked = []
    for number in range(passes):
        rows = asked.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == number).select("query_id", "text").collect()
        rows.sort(key=lambda r: (r.text, str(r.query_id)))
        found = Queries.read([r.text for r in rows])
        hits = staged(find_terms(texts, found.vocabulary), "query_terms")
        n, length = hits.where("length > 0").agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
        names = docs.sparkSession.createDataFrame(
            [(i, r.query_id) for i, r in enumerate(rows)], f"query int, query_id {asked.schema['query_id'].dataType.simpleString()}")
        best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
        ranked.append(_rank(found, hits, n, length, top, stages).withColumn("rank", F.row_number().over(best))
                      .where(F.col("rank") <= top).join(F.broadcast(names), "query")
                      .select(F.col("query_id").alias(query_id_col), "rank", F.col("id").alias(id_col), "score"))
    return reduce(DataFrame.unionByName, ranked)
