"""Replacing personal data by keyed surrogates, with SQL functions alone.

A text stays readable and its references stay intact: an entity gets the same surrogate throughout
the corpus, no two entities get the same, and no surrogate is a value that the corpus really has.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    isnotnull,
    isnull,
    lit,
    posexplode,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from ledgerloom.llm.pii_entities import (
    classify_mention,
    build_mention_pattern,
    extract_names,
    split_mention,
    normalize_entity_value,
)
from ledgerloom.llm.pii_surrogates import generate_surrogate, match_mention_format
from ledgerloom.llm.rows import row_key
from ledgerloom.operators.keyed import look_up, union_all
from ledgerloom.scratch import Scratch
from ledgerloom.session import materialize

_MAX_ATTEMPTS = 64


def replace_personal_data(documents: DataFrame, key: str | None = None) -> DataFrame:
    """For each row: ``doc_id``, the new ``text``, ``n_replaced`` mentions, and their ``kinds``.

    It finds e-mail addresses, phone numbers, IPv4 addresses, valid card numbers and IBANs, US
    social security numbers, access keys and passwords, and people named with a title or a common
    given name. A person's names are also replaced where the same text has them alone.

    Null, empty and clean texts are returned as they are, and long ones are searched whole. Repeated
    rows and rows without an id each get their row. Other columns are ignored, and no rows give no
    rows. The table of originals and surrogates is removed before this returns.

    Args:
        documents: Rows with ``doc_id`` and ``text``.
        key: The secret that surrogates are derived from. With the same key, an entity gets the same
            one in another corpus too, unless that collides there. It shows in query plans, so guard
            the event log. By default it is a digest of all the corpus's entities.
    """
    texts = documents.select(row_key(), col("text").cast("string"))
    with Scratch(documents.sparkSession, "pii") as scratch:
        found = scratch.table(_find_mentions(texts))
        parts = scratch.table(_extract_mention_parts(found))
        by_entity = parts.dropna(subset="kind").groupBy("kind", "value")
        entities = scratch.table(by_entity.agg(F.min("role").alias("role")))
        surrogates = _assign_surrogates(
            entities, _derive_corpus_key(entities) if key is None else key, scratch
        )
        edits = materialize(_build_replacements(found, parts, surrogates))

    between = F.split("text", build_mention_pattern(col("names")))
    pieces = zip_with(
        between, "replacements", lambda kept, new: concat_ws("", kept, new)
    )
    rewritten = when(isnotnull("replacements"), array_join(pieces, ""))
    return texts.join(edits, "row_key", "left").select(
        "row_key.doc_id",
        coalesce(rewritten, "text").alias("text"),
        zeroifnull("n_replaced").alias("n_replaced"),
        coalesce("kinds", array()).alias("kinds"),
    )


def _find_mentions(texts: DataFrame) -> DataFrame:
    """``row_key, names, mentions``. Only a text that names a person is searched a second time."""
    again = regexp_extract_all("text", build_mention_pattern(col("names")), 0)
    return (
        texts.withColumn(
            "mentions", regexp_extract_all("text", build_mention_pattern(), 0)
        )
        .filter(size("mentions") > 0)
        .withColumn("names", extract_names(col("mentions")))
        .withColumn(
            "mentions", when(size("names") > 0, again).otherwise(col("mentions"))
        )
        .drop("text")
        .distinct()
    )


def _extract_mention_parts(found: DataFrame) -> DataFrame:
    mentions = found.select(
        "row_key", posexplode("mentions").alias("number", "mention")
    )
    split = split_mention(col("mention"), col("kind"))
    parts = mentions.withColumn("kind", classify_mention(col("mention"))).select(
        "row_key", "number", posexplode(split).alias("place", "part")
    )
    value = normalize_entity_value(col("part.surface"), col("part.kind")).alias("value")
    return parts.select("row_key", "number", "place", "part.*", value)


def _derive_corpus_key(entities: DataFrame) -> str:
    """256 bits that only a holder of the original corpus can work out."""
    quarters = [
        bit_xor(xxhash64(lit(quarter), "kind", "value")) for quarter in range(4)
    ]
    return str(tuple(entities.agg(*quarters).first()))


def _entity_seed(key: str) -> Column:
    """A keyed digest of an entity, nested so that it cannot be extended without the key."""
    inner = sha2(concat_ws("\n", lit(key), "kind", "value"), 256)
    return sha2(concat_ws("\n", lit(key), inner), 256)


def _assign_surrogates(entities: DataFrame, key: str, scratch: Scratch) -> DataFrame:
    """``kind, value, surrogate``, one to one.

    A proposal fails if it is a real value or already given out. If several entities propose the
    same, the least one gets it. Only those that failed try again.
    """
    pending = entities.withColumn("seed", _entity_seed(key))
    assigned = []
    real = entities.select("kind", col("value").alias("surrogate"))
    proposal = generate_surrogate(
        *map(col, ("kind", "value", "role", "seed", "attempt"))
    )
    for attempt in range(_MAX_ATTEMPTS):
        proposed = pending.withColumn("attempt", lit(attempt)).withColumn(
            "surrogate", proposal
        )
        proposed = scratch.table(proposed)
        free = proposed.join(
            union_all([real, *assigned]), ["kind", "surrogate"], "left_anti"
        )
        winners = free.groupBy("kind", "surrogate").agg(F.min("value").alias("value"))
        assigned.append(scratch.table(winners))
        pending = scratch.table(
            proposed.join(assigned[-1], ["kind", "value"], "left_anti")
        )
        if pending.isEmpty():
            return union_all(assigned)
    raise RuntimeError(
        f"There are too few unused values of kind {pending.first().kind}."
    )


def _build_replacements(
    found: DataFrame, parts: DataFrame, surrogates: DataFrame
) -> DataFrame:
    """Per text that changes: ``replacements`` for its mentions in order, and what they were."""

    def in_order(position: str, value: str) -> Column:
        return sort_array(collect_list(struct(position, value)))[value]

    new_surface = match_mention_format(*map(col, ("surrogate", "surface", "kind")))
    replaced = look_up(parts.dropna(subset="kind"), surrogates, ["kind", "value"])
    new_parts = replaced.withColumn("surface", new_surface).select(*parts.columns)
    new_mention = array_join(in_order("place", "surface"), "")
    return (
        new_parts.unionByName(parts.filter(isnull("kind")))
        .repartition("row_key")
        .groupBy("row_key", "number")
        .agg(new_mention.alias("new"), F.max("kind").alias("kind"))
        .groupBy("row_key")
        .agg(
            in_order("number", "new").alias("replacements"),
            count("kind").alias("n_replaced"),
            sort_array(collect_set("kind")).alias("kinds"),
        )
        .filter("n_replaced > 0")
        .join(found.select("row_key", "names"), "row_key")
    )
