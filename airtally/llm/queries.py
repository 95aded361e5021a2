"""Run the corpus operators with their production settings on a standard data folder."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.llm import (
    decontamination,
    embeddings,
    jaccard,
    language,
    mixing,
    personal_data,
    scoring,
    sharding,
    urls,
)
from airtally.llm.token_store import TokenStore, write_token_store
from airtally.llm.tokenizing import Encoder
from airtally.queries.data_folder import table_path
from airtally.session import allocate_run_folders

SHARDS = 64
MIX = {"weights": (5, 2, 1), "budget": 1.5, "max_repeats": 2}
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
URL_RULES = (
    urls.Rule(urls.ALLOW, "org", "/"),
    urls.Rule(urls.BLOCK, "example.org", "/es/"),
    urls.Rule(urls.BLOCK, "example.org", "/en/1"),
    urls.Rule(urls.ALLOW, "com", "/fr/"),
    urls.Rule(urls.BLOCK, "com", "/de/"),
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's span count per base kind, a digest of those spans, and all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    base_kinds = [recognizer.kind for recognizer in personal_data.BASE_RECOGNIZERS]
    return personal_data.find_personal_data(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, excluding the third marked ``held_out`` from training."""
    docs = read_corpus_table(spark, data_dir).withColumn("held_out", _fold_id(3) == 1)
    model = language.fit_languages(docs.where(~F.col("held_out")))
    return language.identify_language(docs, model).select(
        "doc_id",
        "held_out",
        F.col("language.lang").alias("lang_pred"),
        "language.score",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to shards and read back each document's slot and shard."""
    path = allocate_run_folders(spark, "shards")["shards"]
    sharded_docs = sharding.write_shards(
        read_corpus_table(spark, data_dir), path, SHARDS
    )
    return sharded_docs.select("doc_id", "slot", "shard")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with three-word shingle Jaccard similarity >= 0.9."""
    return jaccard.jaccard_join(
        read_corpus_table(spark, data_dir), shingle_words=3, threshold=0.9
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of vectors with cosine similarity >= 0.95."""
    return embeddings.near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), 0.95
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix 1.5 times the corpus size."""
    return mixing.plan_mix(read_corpus_table(spark, data_dir), **MIX)


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's likelihood, excluding the tenth marked ``held_out`` from training."""
    return scoring.score_texts(
        read_corpus_table(spark, data_dir), held_out=_fold_id(10) == 0
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.flag_contaminated(
        read_corpus_table(spark, data_dir), benchmark
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all documents as token ids, then fetch each one through the index and checksum it."""
    docs = read_corpus_table(spark, data_dir)
    return with_token_digests(store_tokens(docs).fetch(docs))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to a model fit on rule-matched URLs."""
    classified = urls.filter_urls(
        read_corpus_table(spark, data_dir, "pages"), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "block_chance"
    )


def store_tokens(
    docs: DataFrame, path: str | None = None, tokenizer_dir: str | None = None
) -> TokenStore:
    """Write a token store, by default to the shared folder and with ``$TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    path = path or allocate_run_folders(docs.sparkSession, "tokens")["tokens"]
    return write_token_store(docs, path, Encoder(tokenizer_path, END_ID, by_word=True))


def with_token_digests(tokens_df: DataFrame) -> DataFrame:
    """Return token store rows with a CRC32 checksum in place of the token ids."""
    return tokens_df.select(
        F.col("key").alias("doc_id"),
        "start",
        "n_tokens",
        F.crc32("token_ids").alias("ids_crc32"),
    )


def _fold_id(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
