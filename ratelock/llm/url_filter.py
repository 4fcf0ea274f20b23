"""Filter pages using allowlists and blocklists of hosts and paths.

Rules are broadcast as a trie, so matching needs no shuffle and is unaffected by host skew. A list too large for one
trie is partitioned into several size-limited tries. These are applied in sequence, keeping the best match per URL.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    greatest,
    isnull,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    regexp_replace,
    size,
    split,
    substring_index,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ratelock.llm.batches import configure_workers
from ratelock.llm.documents import text_or_empty, unique_column_name
from ratelock.llm.url_trie import NormalizedPathTrie, UrlTrie
from ratelock.sources.files import materialize
from ratelock.sources.literals import create_literal_table

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_USER_PORT_AND_FINAL_DOT = r"(?s)^.*@|\.?(?::[0-9]*)?\z"

# Syntax to strip from rules in published lists: a hosts-file address prefix, a scheme, a wildcard, or ||host^.
_SINKHOLE_ADDRESS = r"^(?:0\.0\.0\.0|127\.0\.0\.1|::1?)\s+"
_RULE_SYNTAX_AFFIXES = r"^(?:\|\||[A-Za-z][A-Za-z0-9+.-]*://)?(?:\*?\.(?=[^/]))?|\^$"

_MATCH = "length int, blocks boolean, rule string"

# Approximate Python worker memory overhead per host label or path segment, excluding its characters.
_BYTES_PER_STEP = 200


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _longest_match(trie: Broadcast, host: Column, path: Column) -> Column:
    schema = StructType.fromDDL(_MATCH)
    arrow_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def match(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array(
            list(map(trie.value.longest_match, hosts.to_pylist(), paths.to_pylist())),
            arrow_type,
        )

    return match(host, path)


class UrlFilter:
    """URL filter built from `entries`, each a `rule` such as `example.com/en/` and a `verdict` of `allow` or `block`.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. A rule without a host matches
    every host. The longest matching rule wins. Ties go to block over allow, then to the last rule in code-point order.
    If no rule matches, the verdict is `default`.

    The host is the text from the first `://` to the next `/`, `?` or `#`, with ASCII letters lowercased. The path runs
    from there to `?` or `#`. With `bare_hosts`, userinfo, port and a trailing dot are stripped from the host so they
    cannot be used to bypass a block. A URL that is null or has no `://` has an empty host and path. Long URLs are not
    truncated. Null ids and duplicate rows pass through, empty input produces empty output, and other columns never
    cause name collisions. Null and blank rules are ignored, rules are deduplicated, and an unknown verdict raises
    `ValueError`.

    With `normal_paths`, paths are normalized before matching, so neither `/%61dmin` nor `/x/../admin` bypasses a block
    on `/admin`, and an empty path is treated as `/`. The output still contains the original path.

    `max_trie_bytes` is the approximate worker memory limit per trie. It never affects verdicts.
    """

    def __init__(
        self,
        entries: DataFrame,
        *,
        default: str = ALLOW,
        bare_hosts: bool = True,
        normal_paths: bool = False,
        max_trie_bytes: int = 128 * 2**20,
    ) -> None:
        if default not in (ALLOW, BLOCK):
            raise ValueError(
                f"The default verdict must be {ALLOW} or {BLOCK}, not {default!r}"
            )
        self._spark = entries.sparkSession
        self._default = default
        self._bare_hosts = bare_hosts
        self._trie_of = NormalizedPathTrie if normal_paths else UrlTrie
        configure_workers(self._spark)
        rule = regexp_replace("rule", r"^\s+|\s+$", "")
        verdict = col("verdict")
        self._entries = entries.where(rule != "").select(
            _ascii_lower(substring_index(rule, "/", 1)).alias("host"),
            regexp_extract(rule, "(?s)/.*", 0).alias("path"),
            when(verdict.isin(ALLOW, BLOCK), verdict == BLOCK).alias("blocks"),
        )
        n_components = size(split("host", r"\.")) + size(split("path", "/"))
        entry_bytes = _BYTES_PER_STEP * n_components.cast("long") + 2 * octet_length(
            concat("host", "path")
        )
        n_bytes, n_invalid = self._entries.agg(
            F.sum(entry_bytes), count_if(isnull("blocks"))
        ).first()
        if n_invalid:
            raise ValueError(
                f"{n_invalid} entries have a verdict other than {ALLOW} or {BLOCK}"
            )
        self.n_tries = -(-(n_bytes or 1) // max_trie_bytes)

    @classmethod
    def of(
        cls, spark: SparkSession, entries: Sequence[tuple[str, str]], **options
    ) -> UrlFilter:
        """Create a filter from a small list of (verdict, rule) pairs."""
        return cls(
            create_literal_table(spark, entries, "verdict string, rule string"),
            **options,
        )

    @classmethod
    def from_files(
        cls, spark: SparkSession, *, block: str, allow: str | None = None, **options
    ) -> UrlFilter:
        """Load a filter from text files, or directories of them, with one rule per line. `#` starts a comment.

        Rules may also be written as `https://host/path`, `*.host`, `.host` or `||host^`. A hosts-file line such as
        `0.0.0.0 host other-host` produces one rule per hostname.
        """

        def read_rules(path: str, verdict: str) -> DataFrame:
            line = regexp_replace(substring_index("value", "#", 1), r"^\s+|\s+$", "")
            hosts = split(regexp_replace(line, _SINKHOLE_ADDRESS, ""), r"\s+")
            raw_rule = explode(
                when(line.rlike(_SINKHOLE_ADDRESS), hosts).otherwise(array(line))
            ).alias("written")
            rule = regexp_replace("written", _RULE_SYNTAX_AFFIXES, "").alias("rule")
            return (
                spark.read.text(path)
                .select(raw_rule)
                .select(rule, lit(verdict).alias("verdict"))
            )

        blocklist = read_rules(block, BLOCK)
        return cls(
            blocklist.union(read_rules(allow, ALLOW)) if allow else blocklist, **options
        )

    def judge(
        self, pages: DataFrame, *, id_col: str = "page_id", url_col: str = "url"
    ) -> DataFrame:
        """Return one row per input row: `page_id`, `host`, `path`, the best matching `rule` or null, and `verdict`."""
        matched = self._matched(
            pages.select(col(id_col).alias("page_id"), *self._parts(url_col))
        )
        verdict = when(self._is_blocked(col("match")), BLOCK).otherwise(ALLOW)
        return matched.select(
            "page_id", "host", "path", "match.rule", verdict.alias("verdict")
        )

    def drop_blocked(self, pages: DataFrame, *, url_col: str = "url") -> DataFrame:
        """Return the allowed rows with all their columns. Only hosts and paths are sent to Python workers."""
        if self.n_tries == 1:
            return pages.where(
                ~self._is_blocked(_longest_match(self._trie(0), *self._parts(url_col)))
            )
        join_key = unique_column_name(pages, "blocked_url")
        urls = (
            pages.select(text_or_empty(url_col).alias(join_key))
            .distinct()
            .select(join_key, *self._parts(join_key))
        )
        blocked_urls = (
            self._matched(urls).where(self._is_blocked(col("match"))).select(join_key)
        )
        return pages.join(
            blocked_urls, text_or_empty(url_col) == col(join_key), "left_anti"
        )

    def _parts(self, url_col: str) -> list[Column]:
        host, path = (
            regexp_extract(text_or_empty(url_col), _HOST_AND_PATH, group)
            for group in (1, 2)
        )
        if self._bare_hosts:
            host = regexp_replace(host, _USER_PORT_AND_FINAL_DOT, "")
        return [_ascii_lower(host).alias("host"), path.alias("path")]

    def _is_blocked(self, match: Column) -> Column:
        return coalesce(match["blocks"], lit(self._default == BLOCK))

    def _trie(self, trie_idx: int) -> Broadcast:
        shard = self._entries.where(
            pmod(xxhash64("host", "path"), lit(self.n_tries)) == trie_idx
        )
        return self._spark.sparkContext.broadcast(
            self._trie_of(zip(*shard.distinct().toArrow().to_pydict().values()))
        )

    def _matched(self, df: DataFrame) -> DataFrame:
        """Add the best `match` for each `host` and `path`. Materialize between tries so only one is held in memory."""
        df = df.withColumn("match", lit(None).cast(StructType.fromDDL(_MATCH)))
        for trie_idx in range(self.n_tries):
            trie = self._trie(trie_idx)
            df = df.withColumn(
                "match",
                greatest("match", _longest_match(trie, col("host"), col("path"))),
            )
            if trie_idx < self.n_tries - 1:
                df = materialize(df)
                trie.destroy()
        return df
