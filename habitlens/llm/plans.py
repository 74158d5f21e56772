"""Corpus operators with production parameters, each exposed as a ``(spark, data_dir)`` function."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitlens.llm.embedding_dedup import embedding_groups
from habitlens.llm.frames import is_finite_vector
from habitlens.llm.language_id import fit_language_model, identify_language
from habitlens.llm.license_scan import fit_license_model, scan_licenses
from habitlens.llm.packing import tokenize_and_chunk, pack_chunks
from habitlens.llm.piece_model import load_piece_model
from habitlens.llm.sentence_pieces import encode
from habitlens.llm.simhash import simhash_groups
from habitlens.llm.suffix_dedup import find_repeats
from habitlens.llm.token_files import read_token_files, write_token_files
from habitlens.llm.tokenizing import ID_TYPE, tokenizer_path
from habitlens.llm.top_k_search import top_k_products
from habitlens.llm.url_filter import ALLOW, BLOCK, classify_urls, create_rules_df
from habitlens.sources.tables import extract_path
from habitlens.storage.workspace import new_temp_path

SHINGLE_WORDS = 3
SIMHASH_RADIUS = 2
MIN_REPEAT_BYTES = 400
MIN_REPEAT_WORDS = 50
SEQUENCE_TOKENS = 2048
URL_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``embeddings`` or ``pages``."""
    return spark.read.parquet(extract_path(data_dir, table))


def top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five inner products for every 50th vector, quantizing components to 1/256."""
    finite_df = read_table(spark, data_dir, "embeddings").filter(
        is_finite_vector(F.col("embedding"))
    )
    quantized = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    vectors_df = finite_df.select("vec_id", quantized.alias("embedding"))
    return top_k_products(vectors_df.filter(F.col("vec_id") % 50 == 0), vectors_df, k=5)


TOP_K_SEARCH_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS v
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
"""


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label matches at cosine threshold 0.98 and its group's first id."""
    return embedding_groups(read_table(spark, data_dir, "embeddings"), threshold=0.98)


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of 400+ bytes and report removal statistics for each document.

    ``kept_sha256`` is the digest of the remaining text. ``n_passage_bytes`` counts the document's
    bytes in repeated passages of 50+ words, whether or not they were removed.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    n_passage_bytes = F.aggregate(
        "passages",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return find_repeats(docs, MIN_REPEAT_BYTES, min_words=MIN_REPEAT_WORDS).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        n_passage_bytes.alias("n_passage_bytes"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_table(spark, data_dir, "documents")
    predictions_df = identify_language(
        docs, fit_language_model(docs.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with SentencePiece and report whether it decodes back to its text."""
    model = load_piece_model(tokenizer_path("piece_bpe_32k.model"))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    n_tokens = F.array_size("ids").alias("n_tokens")
    return encode(docs, model).select("doc_id", "ids", n_tokens, "round_trip")


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document chunk to a 2,048-token sequence and an offset within it."""
    chunks_df = build_training_chunks(read_table(spark, data_dir, "documents"))
    return pack_chunks(chunks_df.drop("ids"), SEQUENCE_TOKENS)


def build_training_chunks(docs: DataFrame) -> DataFrame:
    """Tokenize documents with byte-level BPE into checksummed chunks that fit in a sequence."""
    chunks_df = tokenize_and_chunk(
        docs, tokenizer_path("byte_bpe_50k.json"), SEQUENCE_TOKENS, end_id=0
    )
    return chunks_df.withColumn("ids_crc32", F.crc32("ids"))


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the verdict and matching rule for each page URL. Unmatched pages are allowed."""
    pages_df = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages_df, create_rules_df(spark, URL_RULES)).drop("url")


URL_FILTER_SQL = """
WITH rules(host, path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), located AS (
    SELECT row_number() OVER () AS number, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM located u
LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY number ORDER BY length(r.host || r.path) DESC) = 1
"""


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to seekable token files, read them back and summarize each document."""
    output_dir = new_temp_path(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    write_token_files(docs, output_dir, tokenizer_path("word_bpe_49k.json"), end_id=1)
    return read_token_files(spark, output_dir).select(
        "doc_id",
        "start",
        (F.length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's confirmed license families and the supporting paragraphs."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return scan_licenses(docs, fit_license_model(docs)).drop("text")


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document id in its near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    groups_df = simhash_groups(docs, SHINGLE_WORDS, SIMHASH_RADIUS)
    return groups_df.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


PLANS = {
    plan.__name__: plan
    for plan in (
        language_id,
        url_filter,
        license_scan,
        simhash_dedup,
        suffix_dedup,
        embedding_dedup,
        top_k_search,
        sentence_pieces,
        best_fit_packing,
        token_files,
    )
}
