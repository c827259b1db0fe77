"""Deduplicate passages across documents using compact windows.

This follows Peng, Wang and Deng, "Near-Duplicate Sequence Search at Scale for Large Language Model
Memorization Evaluation" (2023). Here a token is a word shingle, and a stretch is any span of
``min_words`` consecutive words.

1. For a given hash function, each node of a text's Cartesian tree is the min-hash of an interval
   of stretches, called a compact window. There is roughly one per ``min_words / 2`` words.
2. Windows are grouped by min-hash and paired with the first window in their group. This resolves
   most duplicates, so a passage found in millions of documents costs one comparison per document.
3. An interval join finds the stretches that have an earlier window under enough hash functions.
4. These candidates are verified against the words of the earlier windows.
5. A group's first window may share only a few words with the rest, so stretches that collide under
   every hash function but occur in none of those windows are also matched with each other.
6. Each remaining stretch with a collision is compared with every distinct earlier window in its
   groups, in bounded tiles. It is skipped if too many of its shingles occur in none of them.

Every exact duplicate of a stretch in an earlier document is therefore removed. A near-duplicate,
as defined in ``stretches``, is removed if it shares a min-hash with any of its sources.
"""

from collections.abc import Callable
from functools import partial
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    first,
    inline,
    isnotnull,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from ledgerloom.llm import stretches, windows
from ledgerloom.llm.batches import configure_arrow_batch_size
from ledgerloom.llm.rows import row_key, text_or_empty
from ledgerloom.llm.shared_shingles import PACK_SCHEMA, find_known_shingles
from ledgerloom.llm.shared_windows import find_shared_windows
from ledgerloom.llm.tiles import into_tiles, map_tiles
from ledgerloom.llm.windows import PassageOptions
from ledgerloom.operators.keyed import union_all
from ledgerloom.scratch import Scratch
from ledgerloom.session import materialize

_WINDOWS_PER_BLOCK = 1024
# Each bucket holds the windows or shingles for roughly this many bytes of text.
_BYTES_PER_BUCKET = 4 << 20
# Overlapping windows and their shingles are larger than the texts, so shuffle groups in shards.
_GROUP_SHARES = 3
_COPIES_PER_TURN = 2


def remove_repeated_passages(
    documents: DataFrame, options: PassageOptions | None = None
) -> DataFrame:
    """Remove passages that are duplicated across documents.

    Returns ``doc_id, text, n_words, removed_words, shares_passage, passages`` for each input row.
    A passage is kept in the document with the smallest id (nulls first). In the others it is
    removed from ``text`` and listed in ``passages`` with ``start`` and ``end`` (code point offsets
    in the original text), ``source_id`` and ``similarity``. ``shares_passage`` flags both the
    source and its duplicates.

    Words are split on ASCII whitespace, with A-Z lowercased. Null and short texts are unchanged,
    and long texts are searched in full. Repetition within a single document is kept, and rows with
    the same id and text count as one document. Other columns are ignored, and empty input produces
    empty output.
    """
    options = options or PassageOptions()
    configure_arrow_batch_size(documents.sparkSession)
    id_type = documents.select("doc_id").dtypes[0][1]

    with Scratch(documents.sparkSession, "passages") as scratch:
        with Scratch(documents.sparkSession, "windows") as stage_scratch:
            texts = stage_scratch.table(
                _number_distinct_documents(documents), bulky=True
            )
            row_keys = scratch.table(texts.select("number", "row_key"))
            buckets = ceil(
                (texts.agg(F.sum("bytes")).first()[0] or 1) / _BYTES_PER_BUCKET
            )
            shared_windows = find_shared_windows(texts, options, buckets, stage_scratch)
            confirmed = _find_confirmed_passages(
                texts.select("number", "text"), shared_windows, options, scratch
            )
            shared_windows = shared_windows.select("number", "windows")
            known_shingles = _find_known_shingles(
                texts, shared_windows, options, buckets, stage_scratch
            )
            unresolved = _find_unresolved_windows(
                texts, shared_windows, known_shingles, confirmed, options
            )
            unresolved = scratch.table(unresolved, bulky=True)
            sources = _find_source_windows(
                texts,
                shared_windows,
                known_shingles,
                unresolved,
                options,
                stage_scratch,
            )
            sources = scratch.table(sources, bulky=True)
        passages = confirmed.union(
            _find_earliest_sources(unresolved, sources, options, scratch)
        )
        passages_by_doc = materialize(_group_passages_by_document(passages, row_keys))

    originals = documents.select(row_key(), "doc_id", col("text").cast("string"))
    return originals.join(passages_by_doc, "row_key", "left").mapInArrow(
        windows.cut_out,
        f"doc_id {id_type}, text string, n_words long, removed_words long, shares_passage boolean, "
        f"passages array<struct<start: int, end: int, source_id: {id_type}, similarity: double>>",
    )


def _run_arrow_stage(
    df: DataFrame, func: Callable, options: PassageOptions, columns_ddl: str
) -> DataFrame:
    return df.mapInArrow(partial(func, options=options), f"number long, {columns_ddl}")


def _number_distinct_documents(documents: DataFrame) -> DataFrame:
    """Deduplicate rows into ``row_key, text, copies, bytes``, with a ``number`` in key order."""
    texts = documents.select(row_key(), text_or_empty()).repartitionByRange("row_key")
    distinct_texts = texts.groupBy("row_key").agg(
        first("text").alias("text"), count("*").alias("copies")
    )
    return distinct_texts.sortWithinPartitions("row_key").withColumns(
        {"bytes": octet_length("text"), "number": monotonically_increasing_id()}
    )


def _find_confirmed_passages(
    texts: DataFrame,
    shared_windows: DataFrame,
    options: PassageOptions,
    scratch: Scratch,
) -> DataFrame:
    """Find near-duplicates of each group's first window, plus all exact duplicate passages."""
    with Scratch(texts.sparkSession, "first-windows") as stage_scratch:
        verified = _run_arrow_stage(
            texts.join(_with_excerpts(shared_windows, texts), "number"),
            windows.verify,
            options,
            "passages array<struct<start: int, end: int, source: long, similarity: double>>,"
            "unmatched array<struct<key: long, opening: long, start: int, end: int>>",
        )
        verified, join_keys = stage_scratch.table(verified), ["key", "opening"]
        unmatched = verified.select("number", inline("unmatched"))
        doc_ranges = unmatched.groupBy(*join_keys).agg(
            F.min("number").alias("source"), F.max("number").alias("last")
        )
        earliest_sources = stage_scratch.table(doc_ranges.filter("source < last"))
        rematched = unmatched.join(earliest_sources, join_keys).select(
            "number", "start", "end", "source", lit(1.0)
        )
        passages = verified.select("number", inline("passages")).union(rematched)
        return scratch.table(passages.filter("number != source"))


def _find_known_shingles(
    texts: DataFrame,
    shared_windows: DataFrame,
    options: PassageOptions,
    buckets: int,
    scratch: Scratch,
) -> DataFrame:
    """Run ``find_known_shingles`` on the shingles within range of a shared window."""
    pack_shingles = partial(stretches.window_shingles, options=options, buckets=buckets)
    texts_with_windows = texts.select("number", "text").join(shared_windows, "number")
    with Scratch(texts.sparkSession, "shingles") as stage_scratch:
        packs = stage_scratch.table(
            texts_with_windows.mapInArrow(pack_shingles, PACK_SCHEMA)
        )
        return scratch.table(find_known_shingles(packs))


def _find_unresolved_windows(
    texts: DataFrame,
    shared_windows: DataFrame,
    known_shingles: DataFrame,
    confirmed: DataFrame,
    options: PassageOptions,
) -> DataFrame:
    """Find the windows that may still contain a duplicate passage."""
    candidate_docs = (
        texts.join(shared_windows, "number")
        .join(known_shingles.filter(size("known") > 0), "number")
        .join(_collect_spans(confirmed, "removed"), "number", "left")
        .select("number", "text", "windows", "known", "removed")
    )
    stretch_type = "struct<token: int, start: int, end: int>"
    columns_ddl = f"group long, tokens binary, stretches array<{stretch_type}>"
    unresolved = _run_arrow_stage(
        candidate_docs, stretches.open_windows, options, columns_ddl
    )
    return unresolved.withColumn("node", xxhash64("number", "tokens"))


def _find_source_windows(
    texts: DataFrame,
    shared_windows: DataFrame,
    known_shingles: DataFrame,
    unresolved: DataFrame,
    options: PassageOptions,
    scratch: Scratch,
) -> DataFrame:
    """Find the windows that may contain the source of a later unresolved window."""
    latest_unresolved = unresolved.groupBy(col("group").alias("key")).agg(
        F.max("number").alias("latest")
    )
    earlier_windows = (
        shared_windows.mapInArrow(
            stretches.window_rows, "key long, start int, end int, number long"
        )
        .join(scratch.lookup_table(latest_unresolved), "key")
        .filter("number < latest")
    )
    source_docs = (
        texts.join(_collect_spans(earlier_windows, "windows", "key"), "number")
        .join(
            known_shingles.withColumn("shared", concat("known", "passed_on")), "number"
        )
        .select("number", "row_key", "text", "windows", "shared")
    )
    key_type = texts.schema["row_key"].dataType.simpleString()
    columns_ddl = f"row_key {key_type}, group long, shingles array<long>, tokens binary"
    sources = _run_arrow_stage(
        source_docs, stretches.source_windows, options, columns_ddl
    )
    return sources.withColumn("node", xxhash64("row_key", "shingles")).drop(
        "row_key", "shingles"
    )


def _find_earliest_sources(
    unresolved: DataFrame, sources: DataFrame, options: PassageOptions, scratch: Scratch
) -> DataFrame:
    """Match unresolved windows to all sources in their group, keeping the earliest per stretch."""
    shard_filters = [
        pmod("group", _GROUP_SHARES) == shard for shard in range(_GROUP_SHARES)
    ]
    matches = union_all(
        _matches(
            unresolved.filter(shard_filter),
            sources.filter(shard_filter),
            options,
            scratch,
        )
        for shard_filter in shard_filters
    )
    return _get_earliest_matches(matches).drop("node")


def _matches(
    unresolved: DataFrame, sources: DataFrame, options: PassageOptions, scratch: Scratch
) -> DataFrame:
    """Find a shard's earliest matches, using multiple passes if tiling replicates rows heavily."""
    distinct_sources = sources.groupBy("group", "tokens").agg(
        F.min("number").alias("number"), min_by("node", "number").alias("node")
    )
    members = unresolved.unionByName(
        distinct_sources, allowMissingColumns=True
    ).withColumns(
        {"load": lit(1 / _WINDOWS_PER_BLOCK), "is_inner": isnotnull("stretches")}
    )
    compare = partial(stretches.match_in_tiles, options=options)
    schema = (
        "number long, source long, node long, start int, end int, similarity double"
    )
    with Scratch(sources.sparkSession, "tiles") as stage_scratch:
        members = stage_scratch.table(members)
        tiled = into_tiles(members, stage_scratch)
        num_passes = 1 + tiled.count() // (_COPIES_PER_TURN * members.count() + 1)
        pass_id = pmod(xxhash64("group", "low_block", "high_block"), num_passes)
        matches = (
            map_tiles(tiled.filter(pass_id == i), compare, schema)
            for i in range(num_passes)
        )
        return union_all(scratch.table(_get_earliest_matches(df)) for df in matches)


def _get_earliest_matches(matches: DataFrame) -> DataFrame:
    earliest_match = F.min(struct("source", "node", "similarity")).alias("first")
    span_columns = ["number", "start", "end"]
    return (
        matches.groupBy(*span_columns)
        .agg(earliest_match)
        .select(*span_columns, "first.*")
    )


def _collect_spans(
    spans: DataFrame, output_column: str, *extra_columns: str
) -> DataFrame:
    """Group spans by document ``number`` and collect them into the array ``output_column``."""
    span = struct("start", "end", *extra_columns)
    return spans.groupBy("number").agg(collect_list(span).alias(output_column))


def _with_excerpts(shared_windows: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each document's ``candidates`` with source excerpts, and its ``full`` intervals."""
    start = col("source_start")
    end = col("source_end")
    excerpt = substring("text", start + 1, end - start).alias("excerpt")
    candidates = shared_windows.select(
        col("number").alias("holder"), inline("candidates")
    )
    candidates_with_excerpts = (
        texts.join(candidates, col("source") == col("number"))
        .withColumn("text", col("text").cast("binary"))
        .select("holder", struct("start", "end", "source", excerpt).alias("candidate"))
        .groupBy(col("holder").alias("number"))
        .agg(collect_list("candidate").alias("candidates"))
    )
    full_intervals = shared_windows.filter(
        size("candidates") + size("full") > 0
    ).select("number", "full")
    return full_intervals.join(candidates_with_excerpts, "number", "left")


def _group_passages_by_document(passages: DataFrame, row_keys: DataFrame) -> DataFrame:
    """Return ``row_key, passages``, with an empty array for documents that are only sources."""
    source_ids = row_keys.select(
        col("number").alias("source"), col("row_key.doc_id").alias("source_id")
    )
    exploded = passages.join(source_ids, "source").select(
        struct("start", "end", "source_id", "similarity").alias("passage"),
        posexplode(array("number", "source")).alias("side", "number"),
    )
    duplicate_passages = collect_set(when(col("side") == 0, col("passage")))
    passages_by_doc = exploded.groupBy("number").agg(
        sort_array(duplicate_passages).alias("passages")
    )
    return passages_by_doc.join(row_keys, "number").select("row_key", "passages")
