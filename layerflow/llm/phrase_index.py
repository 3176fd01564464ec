"""A positional inverted index over texts, and phrases found with it.

Documents are indexed in segments of a few megabytes. A row of the index holds the places of
one word in one segment; a row without a word holds where each document begins. Words are runs
of digits, letters and characters beyond ASCII, with A-Z read as a-z, and are kept as 64-bit
hashes. A phrase is looked up from its rarest word: the places of each further word, moved by
its distance in the phrase, are intersected with what is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.llm.stored import stored
from layerflow.llm.words import TextSlice, mix, text_slices

SEGMENT_BYTES = 4_000_000
WINDOW = 10
CANDIDATES = 2_000_000

_INDEX = pa.schema(
    [("segment", pa.int64()), ("term", pa.int64()), ("n", pa.int64()), ("places", pa.list_(pa.int32())), ("docs", pa.list_(pa.int64()))]
)
_MATCH = pa.struct([("item_id", pa.int64()), ("first", pa.int64()), ("last", pa.int64())])
_FOUND = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_hit", pa.int64()), ("matches", pa.list_(_MATCH))])
_FOUND_DDL = "doc_id long, n_words long, n_hit long, matches array<struct<item_id:long,first:long,last:long>>"

_STEP = np.uint64(0x9E3779B97F4A7C15)
_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
_CODES[65:91] = _CODES[97:123]
_IN_WORD = np.array([b > 127 or chr(b).isalnum() for b in range(256)])


def word_hashes(texts: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every word in reading order.

    A hash adds up a code for each byte times a factor for its place in the word.
    """
    inside = _IN_WORD[texts.data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    borders = texts.offsets[:-1][np.diff(texts.offsets) > 0]
    opens[borders] = inside[borders]
    starts = np.flatnonzero(opens)
    if len(starts) == 0:
        return np.zeros(0, dtype=np.int64), starts
    word = np.cumsum(opens, dtype=np.int32)[inside] - 1
    letters = np.flatnonzero(inside)
    place = letters - starts[word]
    factors = mix(np.arange(1, int(place.max()) + 2, dtype=np.uint64) * _STEP) | np.uint64(1)
    sums = np.add.reduceat(_CODES[texts.data[letters]] * factors[place], np.flatnonzero(place == 0))
    return mix(sums).view(np.int64), np.searchsorted(texts.offsets, starts, side="right") - 1


def _index_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    segment = TaskContext.get().partitionId() << 32
    for batch in batches:
        for texts in text_slices(batch.column("text"), SEGMENT_BYTES):
            hashes, doc = word_hashes(texts)
            # A free place behind every document keeps phrases from running into the next one.
            begins = np.arange(texts.count + 1) + np.searchsorted(doc, np.arange(texts.count + 1))
            order = np.argsort(hashes, kind="stable")
            terms, first = np.unique(hashes[order], return_index=True)
            places = np.concatenate([begins, (np.arange(len(doc)) + doc)[order]]).astype(np.int32)
            ends = np.concatenate([[0], first + len(begins), [len(places)]]).astype(np.int32)
            ids = batch.column("doc_id").slice(texts.first, texts.count)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(len(terms) + 1, segment)),
                    pa.concat_arrays([pa.nulls(1, pa.int64()), pa.array(terms)]),
                    pa.array(np.diff(ends).astype(np.int64)),
                    pa.ListArray.from_arrays(ends, places),
                    pa.concat_arrays([pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids), pa.nulls(len(terms), pa.list_(pa.int64()))]),
                ],
                schema=_INDEX,
            )
            segment += 1


def build_index(documents: DataFrame) -> DataFrame:
    """Index the words of ``documents(doc_id, text)`` and store the index in the shared folder.

    Rows that share a ``doc_id`` stay documents of their own; a NULL text has no words. A text
    is never cut, so the longest has to fit in a task's memory.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return stored(docs.mapInArrow(_index_segments, "segment long, term long, n long, places array<int>, docs array<long>"), "phrase-index")


def _cut_windows(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows of every text: each run of ``size`` words, or all words of a shorter text."""
    for batch in batches:
        for texts in text_slices(batch.column("text")):
            hashes, doc = word_hashes(texts)
            ends = np.searchsorted(doc, np.arange(texts.count + 1))
            item, terms = [], []
            for i in range(texts.count):
                words = hashes[ends[i] : ends[i + 1]]
                windows = np.lib.stride_tricks.sliding_window_view(words, min(size, max(len(words), 1))) if len(words) else []
                item += [batch.column("item_id")[texts.first + i]] * len(windows)
                terms += list(windows)
            yield pa.RecordBatch.from_arrays([pa.array(item, pa.int64()), pa.array(terms, pa.list_(pa.int64()))], ["item_id", "terms"])


def _intersect(
    terms: np.ndarray, keys: np.ndarray, first: np.ndarray, asked: list[np.ndarray], slop: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query number, first and last place of every match.

    ``keys`` holds term number and place of every posting in order, ``first`` where each term
    begins, and ``asked`` the terms, distances and bounds of the queries, rarest term first.
    """
    wanted, distance, bounds = asked
    term = np.minimum(np.searchsorted(terms, wanted), len(terms) - 1)
    known = terms[term] == wanted
    rarest, length = bounds[:-1], np.diff(bounds)
    found = [(np.zeros(0, dtype=np.int64),) * 3]
    counts = np.where(known[rarest], first[term[rarest] + 1] - first[term[rarest]], 0)
    blocks = np.flatnonzero(np.diff(np.cumsum(counts) // CANDIDATES, prepend=0)).tolist()
    for low, high in zip([0, *blocks], [*blocks, len(counts)]):
        n = counts[low:high]
        query = np.repeat(np.arange(low, high), n)
        posting = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + first[term[rarest[query]]]
        start = (keys[posting] & 0xFFFFFFFF) - distance[rarest[query]]
        begin = end = keys[posting] & 0xFFFFFFFF
        for rank in range(1, int(length[low:high].max(initial=0))):
            more = length[query] > rank
            at = np.where(more, rarest[query] + rank, 0)
            place = start + distance[at]
            near = (term[at] << 32) + np.maximum(place - slop, 0)
            hit = np.minimum(np.searchsorted(keys, near), len(keys) - 1)
            fits = known[at] & (place + slop >= 0) & (keys[hit] >= near) & (keys[hit] <= (term[at] << 32) + place + slop)
            there = np.where(more, keys[hit] & 0xFFFFFFFF, begin)
            keep = fits | ~more
            query, start = query[keep], start[keep]
            begin, end = np.minimum(begin, there)[keep], np.maximum(end, there)[keep]
        found.append((query, begin, end))
    return tuple(np.concatenate(parts) for parts in zip(*found))


def _search_segment(slop: int, postings: pa.Table, queries: pa.Table) -> pa.Table:
    """Matches of the queries that concern one segment, for each of its documents."""
    postings = postings.sort_by([("term", "ascending")]).combine_chunks()
    head = postings.slice(postings.num_rows - 1)  # the row without a term comes last
    ids = head.column("docs").combine_chunks().flatten()
    begins = head.column("places").combine_chunks().flatten().to_numpy().astype(np.int64)
    postings = postings.slice(0, postings.num_rows - 1)
    n_words = np.diff(begins) - 1
    items = first = last = doc = np.zeros(0, dtype=np.int64)
    if queries.num_rows and postings.num_rows:
        places = postings.column("places").combine_chunks()
        lengths = postings.column("n").to_numpy()
        keys = (np.repeat(np.arange(len(lengths)), lengths) << 32) + places.flatten().to_numpy()
        words = queries.column("words").combine_chunks()
        bounds = np.concatenate([[0], np.cumsum(words.value_lengths().to_numpy())])
        asked = [words.flatten().field("term").to_numpy(), words.flatten().field("distance").to_numpy().astype(np.int64), bounds]
        query, first, last = _intersect(postings.column("term").to_numpy(), keys, np.concatenate([[0], np.cumsum(lengths)]), asked, slop)
        doc = np.searchsorted(begins, first, side="right") - 1
        inside = last < begins[doc + 1]
        items, first, last, doc = queries.column("item_id").to_numpy()[query][inside], first[inside], last[inside], doc[inside]
    # Join what overlaps or touches within one item and document.
    order = np.lexsort((first, items, doc))
    items, first, last, doc = items[order], first[order], last[order], doc[order]
    group = np.cumsum((np.diff(items, prepend=0) != 0) | (np.diff(doc, prepend=0) != 0))
    reach = np.maximum.accumulate((group << 32) + last)
    opens = np.flatnonzero(np.concatenate([[True], (group << 32)[1:] + first[1:] > reach[:-1] + 1])[: len(first)])
    last = (reach & 0xFFFFFFFF)[np.append(opens[1:], len(first)) - 1] if len(opens) else last
    items, first, doc = items[opens], first[opens], doc[opens]
    steps = np.zeros(int(begins[-1]) + 1, dtype=np.int64)
    np.add.at(steps, first, 1)
    np.add.at(steps, last + 1, -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(steps) > 0)])
    matches = pa.StructArray.from_arrays([pa.array(items), pa.array(first - begins[doc]), pa.array(last - begins[doc])], fields=list(_MATCH))
    ends = pa.array(np.searchsorted(doc, np.arange(len(ids) + 1)).astype(np.int32))
    hit = covered[begins[1:]] - covered[begins[:-1]]
    return pa.Table.from_arrays([ids, pa.array(n_words), pa.array(hit), pa.ListArray.from_arrays(ends, matches)], schema=_FOUND)


def find_phrases(index: DataFrame, items: DataFrame, window: int = WINDOW, slop: int = 0) -> DataFrame:
    """Look up the phrases of ``items(item_id, text)`` in an index.

    Every run of ``window`` words of an item is a phrase, or all its words if it has fewer.
    With ``slop`` 0 a phrase matches where its words follow each other; otherwise each word
    may lie up to ``slop`` words from its place beside the phrase's rarest word.

    Returns a row per indexed document: ``doc_id``, ``n_words``, ``n_hit`` (words that lie
    inside a match) and ``matches``, an array of item and first and last word from 0, where
    overlapping matches of one item are one. Items without words match nothing, repeated ones
    count once, and a NULL ``item_id`` reads as -1.
    """
    texts = items.select(F.coalesce(F.col("item_id").cast("long"), F.lit(-1)).alias("item_id"), "text")
    windows = stored(texts.mapInArrow(lambda b: _cut_windows(window, b), "item_id long, terms array<long>").distinct(), "phrases")
    terms = windows.select(F.explode("terms").alias("term")).distinct()
    known = index.join(terms, "term")
    frequency = known.groupBy("term").agg(F.sum("n").alias("n"))
    spread = windows.select("item_id", "terms", F.posexplode("terms").alias("distance", "term"))
    queries = (
        spread.join(frequency, "term")
        .groupBy("item_id", "terms")
        .agg(F.sort_array(F.collect_list(F.struct("n", "distance", "term"))).alias("words"))
        .where(F.size("words") == F.size("terms"))
        .select("item_id", "words", F.col("words")[0].term.alias("term"))
    )
    asked = known.select("segment", "term").join(queries, "term").select(F.col("segment").alias("within"), "item_id", "words")
    postings = known.select(*index.columns).unionByName(index.where("term IS NULL"))
    return (
        postings.groupBy("segment")
        .cogroup(asked.groupBy("within"))
        .applyInArrow(lambda postings, queries: _search_segment(slop, postings, queries), _FOUND_DDL)
    )


def contaminated_documents(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Which documents repeat ten words or more in a row of a benchmark item, and of which items.

    ``items_sha256`` is a digest of their ids, sorted as texts and joined by commas.
    """
    found = find_phrases(build_index(documents), items)
    ids = F.array_sort(F.transform(F.array_distinct("matches.item_id"), lambda i: i.cast("string")))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents, with what they repeat of the benchmark table."""
    documents, items = (spark.read.parquet(f"{source_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return contaminated_documents(documents, items)
