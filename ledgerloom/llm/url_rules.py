"""URL allow/block filtering using a sort-merge range join against a rules table.

Reversing the labels of ``www.example.com`` gives the key ``com.example.www.``, so a host and its
subdomains form the interval of keys with that prefix. URLs and rules are sorted together by key,
and a single sweep tracks the nested intervals containing the current key on a stack.

Rows are range-partitioned on boundaries sampled from the URLs. Each rule is replicated to every
partition its interval overlaps, so rules are never broadcast. Salting spreads a skewed host across
several partitions.
"""

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    isnotnull,
    isnull,
    left,
    lit,
    pmod,
    regexp_extract,
    reverse,
    sequence,
    split,
    translate,
    xxhash64,
)

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SAMPLES_PER_RANGE = 20
_MAX_RANGES = 10_000
# A key prefix works just as well as a partition boundary, so truncate keys to limit their size.
_MAX_BOUNDARY_LENGTH = 256
_NUM_SALTS = 1 << 30


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Match each page against the rules and return ``page_id, host, path, rule, verdict``.

    The host follows the first ``://`` and is ASCII-lowercased; the path ends before ``?`` or ``#``.
    Both are empty if the URL is null or has no ``://``. A rule matches its host and all subdomains
    when its path is a prefix of the URL's path. The longest rule takes precedence, with ties going
    to the longer host and then to the blocking rule. If no rule matches, ``rule`` is null and the
    verdict is ``default``. Duplicate pages and pages with a null id are preserved, URLs may be any
    length, other columns are ignored, and empty input produces empty output.

    Args:
        pages: Rows with ``page_id`` and ``url``.
        rules: Rows with ``host``, ``path`` and ``verdict``. A null path matches every path. Rules
            without a host or a verdict are ignored. A task holds only the rules for one host and
            its parent domains in memory at a time.
    """
    url = coalesce(col("url").cast("string"), lit(""))
    urls = pages.select(
        "page_id",
        _ascii_lower(regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
        pmod(xxhash64("page_id", url), lit(_NUM_SALTS)).alias("salt"),
    ).withColumn("key", _reverse_host("."))
    valid_rules = rules.filter((col("host") != "") & isnotnull("verdict")).select(
        _ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )

    boundaries = _sample_range_boundaries(urls)

    @arrow_udf("int")
    def get_partition_id(keys: pa.Array, salts: pa.Array) -> pa.Array:
        salted_keys = zip(keys.to_pylist(), salts.to_pylist(), strict=True)
        return pa.array(
            [bisect_right(boundaries, key) for key in salted_keys], pa.int32()
        )

    # "/" follows "." in code point order, so it gives the interval's upper bound.
    first_partition, last_partition = (
        get_partition_id(_reverse_host(suffix), lit(-1)) for suffix in "./"
    )
    replicated_rules = valid_rules.withColumns(
        {"key": _reverse_host("."), "ranges": sequence(first_partition, last_partition)}
    ).select("key", "host", "path", "verdict", explode("ranges").alias("range"))
    return (
        urls.withColumn("range", get_partition_id("key", "salt"))
        .drop("salt")
        .unionByName(replicated_rules, allowMissingColumns=True)
        .repartitionById(len(boundaries) + 1, "range")
        .sortWithinPartitions("key", isnull("verdict"))
        .mapInArrow(
            _match_sorted_urls,
            f"page_id {urls.schema['page_id'].dataType.simpleString()}, "
            "host string, path string, rule string, verdict string",
        )
        .fillna(default, "verdict")
    )


def _ascii_lower(host: Column) -> Column:
    return translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _reverse_host(suffix: str) -> Column:
    return concat(array_join(reverse(split("host", r"\.")), "."), lit(suffix))


def _sample_range_boundaries(urls: DataFrame) -> list[tuple[str, int]]:
    """Sample (key, salt) boundaries for balanced range partitions. They never affect verdicts."""
    num_partitions = min(
        int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions")), _MAX_RANGES
    )
    sample_size = num_partitions * _SAMPLES_PER_RANGE
    fraction = min(1.0, sample_size / max(urls.count(), 1))
    sample = urls.select(left("key", lit(_MAX_BOUNDARY_LENGTH)), "salt").sample(
        fraction, seed=0
    )
    salted_keys = sorted(
        map(tuple, sample.orderBy("salt").limit(2 * sample_size).collect())
    )
    return salted_keys[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]


@dataclass
class _HostRules:
    """Rules for one host: verdicts keyed by path prefix, and the distinct prefix lengths."""

    key: str
    host: str
    verdicts: dict[str, str] = field(default_factory=dict)
    lengths: set[int] = field(default_factory=set)

    def add(self, path: str, verdict: str) -> None:
        existing = self.verdicts.get(path, verdict)
        self.verdicts[path] = (
            BLOCK if BLOCK in (existing, verdict) else min(existing, verdict)
        )
        self.lengths.add(len(path))

    def fitting(self, path: str) -> Iterator[tuple[int, int, str, str]]:
        """Yield a tuple for each rule matching ``path``. The largest tuple takes precedence."""
        for length in self.lengths:
            if (prefix := path[:length]) in self.verdicts:
                rule = self.host + prefix
                yield len(rule), len(self.host), rule, self.verdicts[prefix]


def _match_sorted_urls(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    stack: list[_HostRules] = []
    for batch in batches:
        rules, verdicts = [], []
        columns = [
            batch[name].to_pylist() for name in ("key", "host", "path", "verdict")
        ]
        for key, host, path, verdict in zip(*columns, strict=True):
            while stack and not key.startswith(stack[-1].key):
                stack.pop()
            if verdict is None:
                matches = (
                    rule for host_rules in stack for rule in host_rules.fitting(path)
                )
                *_, rule, verdict = max(matches, default=(None, None))
                rules.append(rule)
                verdicts.append(verdict)
            else:
                if not stack or stack[-1].key != key:
                    stack.append(_HostRules(key, host))
                stack[-1].add(path, verdict)
        yield (
            batch.filter(batch["verdict"].is_null())
            .select(["page_id", "host", "path"])
            .append_column("rule", pa.array(rules, pa.string()))
            .append_column("verdict", pa.array(verdicts, pa.string()))
        )
