"""Predefined queries that run each operator with its production settings over a folder of Parquet tables.

They return digests instead of texts and tokens, so that two runs can be compared cheaply. The `*_SQL`
constants are reference implementations of some of the queries in plain DuckDB SQL.
"""

from __future__ import annotations

import hashlib
import math
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    broadcast,
    col,
    length,
    lower,
    lpad,
    octet_length,
    sha2,
)

from ratelock.llm.batches import flatten_list_array
from ratelock.llm.bpe import Tokenizer
from ratelock.llm.clustering import cluster_vectors
from ratelock.llm.exact_dedup import find_exact_duplicates
from ratelock.llm.hard_negatives import NegativeMiner
from ratelock.llm.html_extraction import extract_main_text
from ratelock.llm.line_dedup import drop_repeated_lines
from ratelock.llm.mixing import Mixer
from ratelock.llm.neighbours import VectorIndex
from ratelock.llm.quality import quality_scores
from ratelock.llm.simhash import find_near_duplicates
from ratelock.llm.substring_dedup import remove_repeated_spans
from ratelock.llm.url_filter import ALLOW, BLOCK, UrlFilter
from ratelock.llm.warc import WarcArchive
from ratelock.operators.skew import estimate_size_bytes, spread
from ratelock.session import configure_session
from ratelock.sources.files import materialize, create_scratch_folder

# Typical size of a Parquet row group, which cannot be split across read tasks.
_ROW_GROUP_BYTES = 128 * 2**20

# Weight each source by the square root of its size (temperature 2), so that large sources do not dominate the mix.
SOURCE_MIXER = Mixer(weights=math.sqrt)

URL_RULES = (
    (ALLOW, "com/"),
    (BLOCK, "example.com/en/"),
    (ALLOW, "www.example.com/en/"),
    (BLOCK, "net/es/"),
    (BLOCK, "net/fr/"),
)

EXACT_DUPLICATES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id,
       first(doc_id) OVER best_first AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER best_first = 1 AS kept,
       sha256(content) AS text_sha256
FROM normalised
WINDOW best_first AS (PARTITION BY content ORDER BY n_chars DESC, doc_id)
"""

REPEATED_SPANS_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n_words FROM split
), windows AS (
    SELECT *, CASE WHEN place + 13 <= n_words THEN string_agg(word, ' ') OVER ahead END AS phrase
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged AS (
    SELECT *, phrase IS NOT NULL AND min(doc_id) OVER (PARTITION BY phrase) < doc_id AS repeats FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

REPEATED_LINES_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
), lines AS (
    SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS place FROM split
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines
), verdicts AS (
    SELECT line_key, line_key <> '' AND count(DISTINCT doc_id) >= 10 AS dropped FROM keyed GROUP BY line_key
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM keyed JOIN verdicts USING (line_key)
GROUP BY doc_id
"""

CENTROID_CLUSTERS_SQL = """
WITH RECURSIVE vectors AS MATERIALIZED (
    SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), components AS MATERIALIZED (
    SELECT vec_id, unnest(range(64)) AS axis, unnest(vector) AS x FROM vectors
), seeds AS (
    SELECT (row_number() OVER (ORDER BY sha256('2:' || vec_id)) - 1)::INT AS cluster, vector
    FROM vectors QUALIFY cluster < 40
), centroids(step, cluster, axis, c) AS (
    SELECT 0, cluster, unnest(range(64)), unnest(vector) FROM seeds
    UNION ALL
    SELECT step + 1, cluster, axis, coalesce(mean, c)
    FROM centroids LEFT JOIN (
        SELECT cluster, axis, floor(sum(x) / count(*))::BIGINT AS mean
        FROM components JOIN (
            SELECT vec_id, cluster FROM components JOIN centroids USING (axis) GROUP BY vec_id, cluster
            QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY sum((x - c) * (x - c)), cluster) = 1
        ) USING (vec_id)
        GROUP BY cluster, axis
    ) USING (cluster, axis)
    WHERE step < 5
), final AS MATERIALIZED (
    FROM centroids WHERE step = 5
), members AS (
    SELECT vec_id, cluster, sum((x - c) * (x - c))::BIGINT AS distance
    FROM components JOIN final USING (axis) GROUP BY vec_id, cluster
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
), digests AS (
    SELECT cluster, sha256(string_agg(c::VARCHAR, ',' ORDER BY axis)) AS centroid_sha256 FROM final GROUP BY cluster
)
SELECT vec_id, cluster, distance, (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia, centroid_sha256
FROM members JOIN digests USING (cluster)
"""

URL_VERDICTS_SQL = r"""
WITH rules(verdict, domain, prefix) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), parts AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages
)
SELECT page_id, host, path, domain || prefix AS rule, coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `pages` or `embeddings` table from `folder`."""
    return configure_session(spark).read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small single-file table to parallelize expensive per-row work. Return other tables unchanged."""
    is_single_task = (
        estimate_size_bytes(df) <= _ROW_GROUP_BYTES and len(df.inputFiles()) == 1
    )
    return spread(df) if is_single_task else df


def document_site_columns() -> dict[str, Column]:
    """Use `source` as the host and `lang` as the path, since documents have no URL."""
    return {"host": col("source"), "path": col("lang")}


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates: the longest, then the smallest id."""
    return find_exact_duplicates(
        table(spark, folder, "documents"), prefer_longest=True
    ).drop("version")


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove spans of 13 or more words that occur in an earlier document, and return word counts and digests."""
    cleaned = remove_repeated_spans(table(spark, folder, "documents"), min_words=13)
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being good, and whether it is kept."""
    docs = table(spark, folder, "documents")
    labels = table(spark, folder, "labels")
    return quality_scores(docs, labels, **document_site_columns()).drop("version")


def _ids_sha256(token_ids: pa.Array) -> pa.Array:
    values, offsets = flatten_list_array(token_ids)
    ids = values.to_numpy().astype("<u4")
    return pa.array(
        [
            hashlib.sha256(ids[lo:hi]).hexdigest()
            for lo, hi in pairwise(offsets.tolist())
        ],
        pa.string(),
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, and digests of its token ids (32-bit little-endian) and decoded text."""
    tokenizer = Tokenizer.load(spark)
    return tokenizer.encode(
        repartition_if_small(table(spark, folder, "documents"))
    ).select(
        "doc_id",
        "n_tokens",
        arrow_udf(_ids_sha256, "string")("token_ids").alias("ids_sha256"),
        sha2(tokenizer.decode("token_ids", "token_offsets"), 256).alias(
            "decoded_sha256"
        ),
    )


def html_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(table(spark, folder, "pages")).withColumn(
        "n_chars", length("text").cast("long")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's position in a phased mix that weights sources by the square root of their size."""
    return SOURCE_MIXER.schedule(
        table(spark, folder, "documents").select("doc_id", "source")
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours of each vector whose id is divisible by 20, excluding the vector itself."""
    vectors = table(spark, folder, "embeddings")
    return VectorIndex.build(vectors).search(
        vectors.where(col("vec_id") % 20 == 0), k=20
    )


def simhash_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash over 3-word shingles, and its connected component at Hamming distance <= 2."""
    groups = find_near_duplicates(
        repartition_if_small(table(spark, folder, "documents")),
        shingle_words=3,
        max_distance=2,
    )
    fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint.alias("fingerprint"), "component_id")


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC, read it back, and return its record metadata, payload size and payload digest."""
    archive = WarcArchive(spark, create_scratch_folder(spark)).write(
        table(spark, folder, "pages"), min_revisit_bytes=100
    )
    return archive.pages().select(
        "page_id",
        octet_length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that occur in 10 or more documents, and return line counts and digests."""
    cleaned = drop_repeated_lines(table(spark, folder, "documents"), min_docs=10)
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def centroid_clustering(spark: SparkSession, folder: str) -> DataFrame:
    """Assign 64-dimensional vectors to 40 clusters, with squared distances and per-cluster and total inertia."""
    clustering = cluster_vectors(
        table(spark, folder, "embeddings"),
        n_clusters=40,
        n_dims=64,
        iterations=5,
        seed=2,
    )
    digest = sha2(array_join(col("centroid").cast("array<string>"), ","), 256).alias(
        "centroid_sha256"
    )
    clusters = materialize(
        clustering.clusters().select("cluster", "cluster_inertia", digest)
    )
    inertia = clusters.agg(F.sum("cluster_inertia")).scalar().alias("inertia")
    return clustering.members.join(broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", inertia, "centroid_sha256"
    )


def mine_hard_negatives(vectors: DataFrame) -> DataFrame:
    """Mine 5 positives per anchor (ids divisible by 100), each with 10 negatives at 30 to 90% of its score."""
    miner = NegativeMiner(n_positives=5, n_negatives=10, band=(0.3, 0.9))
    return miner.mine(vectors, is_anchor=col("vec_id") % 100 == 0)


def url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's host as written, path, matching rule and verdict. Pages matching no rule are allowed."""
    return UrlFilter.of(spark, URL_RULES, bare_hosts=False).judge(
        table(spark, folder, "pages")
    )
