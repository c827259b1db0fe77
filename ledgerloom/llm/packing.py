"""Pack documents into training sequences by concatenating and then splitting their tokens.

The first pass tokenizes each partition and assigns zero-based token offsets. Prefix sums over the
per-partition token counts convert those to global offsets in a single token stream, which the
second pass splits into fixed-length sequences. Neither text nor tokens are shuffled. The first pass
is materialized so that offsets stay stable across task retries.
"""

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from ledgerloom.llm.batches import (
    BATCH_BYTES,
    bounds_from_sizes,
    to_byte_buffer,
    to_binary_array,
    to_list_array,
    configure_arrow_batch_size,
    segment_ids,
    ranges,
    slice_batches_by_bytes,
    rebatch_by_group,
)
from ledgerloom.llm.rows import text_or_empty
from ledgerloom.llm.tokenizing import Encoder
from ledgerloom.scratch import Scratch


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    sequence_length: int = 1024,
    separator_id: int = 0,
) -> DataFrame:
    """Tokenize documents and split them at sequence boundaries, returning one row per piece.

    The output columns are ``doc_id``, ``start`` (token offset within the document), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` (within the sequence), ``doc_position`` (the
    document's offset in the token stream) and ``ids`` (little-endian unsigned 32-bit integers).

    Only the last sequence can be short. Each document ends with ``separator_id``, so a null or
    empty text yields only that token. Long texts span multiple sequences. Every row is packed,
    including duplicates and rows with a null id; ``doc_position`` distinguishes them. Documents
    stay in read order. Other columns are ignored, and empty input produces empty output.
    """
    spark = documents.sparkSession
    configure_arrow_batch_size(spark)
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    max_token_id = max(Encoder(definition).vocabulary_size - 1, separator_id)
    id_type = np.dtype("<u2" if max_token_id < 1 << 16 else "<u4")
    doc_id_ddl = documents.select("doc_id").schema.toDDL()

    tokenize = partial(
        _tokenize_batches,
        definition=spark.sparkContext.broadcast(definition),
        separator_id=separator_id,
        id_type=id_type,
    )
    tokenized = Scratch(spark, "tokens").table(
        documents.select("doc_id", text_or_empty())
        .mapInArrow(tokenize, f"{doc_id_ddl}, place long, doc_tokens long, ids binary")
        .withColumn("partition", spark_partition_id())
    )
    split_documents = partial(
        _split_at_sequence_boundaries,
        partition_starts=spark.sparkContext.broadcast(
            _compute_partition_offsets(tokenized)
        ),
        sequence_length=sequence_length,
        id_type=id_type,
    )
    return tokenized.mapInArrow(
        split_documents,
        f"{doc_id_ddl}, start long, length long, doc_tokens long, sequence_id long, offset long, "
        "doc_position long, ids binary",
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 1024, padding_id: int = 0
) -> DataFrame:
    """Assemble pieces into training rows of ``sequence_id, input_ids, doc_ids, piece_ends``.

    ``input_ids`` is padded to ``sequence_length``. ``piece_ends`` marks the attention boundaries.
    """

    def assemble_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, bounds in rebatch_by_group(batches, ["sequence_id"]):
            offsets = batch["offset"].to_numpy()
            lengths = batch["length"].to_numpy()
            ids = np.full((len(bounds) - 1) * sequence_length, padding_id, np.int32)
            positions = ranges(segment_ids(bounds) * sequence_length + offsets, lengths)
            ids[positions] = to_byte_buffer(batch["ids"])[0].view("<u4")
            yield pa.record_batch(
                {
                    "sequence_id": batch["sequence_id"].take(bounds[:-1]),
                    "input_ids": to_list_array(
                        ids, np.arange(len(bounds)) * sequence_length
                    ),
                    "doc_ids": to_list_array(batch["doc_id"], bounds),
                    "piece_ends": to_list_array(
                        (offsets + lengths).astype(np.int32), bounds
                    ),
                }
            )

    doc_id_type = pieces.schema["doc_id"].dataType.simpleString()
    return (
        pieces.select("sequence_id", "offset", "length", "doc_id", "ids")
        .repartition("sequence_id")
        .sortWithinPartitions("sequence_id", "offset")
        .mapInArrow(
            assemble_batches,
            f"sequence_id long, input_ids array<int>, doc_ids array<{doc_id_type}>, "
            "piece_ends array<int>",
        )
    )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
    definition: Broadcast,
    separator_id: int,
    id_type: np.dtype,
) -> Iterator[pa.RecordBatch]:
    encoder, token_offset = None, 0
    for batch in slice_batches_by_bytes(batches, BATCH_BYTES):
        encoder = encoder or Encoder(definition.value)
        chunks = list(slice_batches_by_bytes([batch]))
        encoded = encoder.encode([chunk["text"] for chunk in chunks], id_type)
        for chunk, (ids, bounds) in zip(chunks, encoded, strict=True):
            ids = np.insert(ids, bounds[1:], separator_id)
            bounds = bounds + np.arange(len(bounds))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "place": token_offset + bounds[:-1],
                    "doc_tokens": np.diff(bounds),
                    "ids": to_binary_array(ids, bounds * id_type.itemsize),
                }
            )
            token_offset += len(ids)
    # The worker outlives this task and would otherwise retain the memory used by its word tables.
    pa.default_memory_pool().release_unused()


def _compute_partition_offsets(tokenized: DataFrame) -> np.ndarray:
    """Return the global token offset at which each first-pass partition starts."""
    totals = dict(tokenized.groupBy("partition").sum("doc_tokens").collect())
    return bounds_from_sizes(
        [totals.get(index, 0) for index in range(max(totals, default=0))]
    )


def _split_at_sequence_boundaries(
    batches: Iterator[pa.RecordBatch],
    partition_starts: Broadcast,
    sequence_length: int,
    id_type: np.dtype,
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches_by_bytes(batches, column="ids"):
        doc_starts = (
            partition_starts.value[batch["partition"].to_numpy()]
            + batch["place"].to_numpy()
        )
        doc_ends = doc_starts + batch["doc_tokens"].to_numpy()
        first_seq_ids = doc_starts // sequence_length
        piece_counts = (doc_ends - 1) // sequence_length - first_seq_ids + 1
        doc_indices = segment_ids(bounds_from_sizes(piece_counts))
        seq_ids = ranges(first_seq_ids, piece_counts)
        piece_starts = np.maximum(doc_starts[doc_indices], seq_ids * sequence_length)
        lengths = (
            np.minimum(doc_ends[doc_indices], (seq_ids + 1) * sequence_length)
            - piece_starts
        )
        ids = to_byte_buffer(batch["ids"])[0].view(id_type).astype("<u4")
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": piece_starts - doc_starts[doc_indices],
                "length": lengths,
                "doc_tokens": batch["doc_tokens"].take(doc_indices),
                "sequence_id": seq_ids,
                "offset": piece_starts % sequence_length,
                "doc_position": doc_starts[doc_indices],
                "ids": to_binary_array(ids, bounds_from_sizes(lengths) * ids.itemsize),
            }
        )
