"""From raw documents to a mixed, indexed store of token ids, in five stages.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last return rows of ``docs`` unmodified, including any extra columns. Every stage returns an
empty DataFrame for empty input.

    spark-submit corpus_pipeline.py --data FOLDER --output FOLDER
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from airtally import files
from airtally.llm import decontamination, jaccard, language, mixing, queries
from airtally.session import build_session, allocate_run_folders
from airtally.sinks.tables import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on labelled documents and drop documents with no confident match.

    Texts that are null, empty or contain no letters are dropped. Null labels are allowed, but if
    all labels are null, no languages are learned and the result is empty.
    """
    return language.filter_by_language(docs, language.fit_languages(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 0.8 Jaccard similarity of five-word shingles, keeping each cluster's lowest id.

    Identical rows collapse to one. Texts without words never match, and null ids sort last.
    """
    return jaccard.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an item from the benchmark in ``sf_dir``. Null texts are kept."""
    return decontamination.drop_contaminated(
        docs, queries.read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to match the target source weights.

    A document sampled twice yields two identical rows. A null source is weighted like any other.
    """
    return mixing.mix_sources(docs, **queries.MIX)


def store_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, path: str | None = None
) -> DataFrame:
    """Write the token store, then read it back to return each row's location and checksum.

    Duplicate rows are stored separately, and a null text is stored as just the end token id.
    """
    return queries.with_token_digests(queries.store_tokens(docs, path).scan())


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
    ("token_ids", store_token_ids),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet.

    Results are written to ``output_dir/<stage>`` and the token store to ``output_dir/store``. If
    ``output_dir`` is omitted, a new folder is allocated on shared storage.
    """
    output_dir = output_dir or allocate_run_folders(spark, "pipeline")["pipeline"]
    docs = queries.read_corpus_table(spark, sf_dir)
    for stage_name, stage in STAGES:
        if stage is store_token_ids:
            stage = partial(stage, path=files.join(output_dir, "store"))
        docs = materialize(
            stage(spark, docs, sf_dir), files.join(output_dir, stage_name)
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder of documents and benchmark tables"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the stages and the token store"
    )
    options = parser.parse_args()
    run(build_session(), options.data, options.output)
