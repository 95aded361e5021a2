"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from airtally.llm import jaccard, queries
from airtally.llm.components import connected_components
from airtally.llm.jaccard import drop_near_duplicates, jaccard_join
from airtally.llm.jaccard_tiles import overlap_bounds, intersection_sizes
from airtally.llm.words import shingle_sets
from airtally.sources.tables import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    reference_connected_components,
    make_documents_df,
    apply_random_edits,
    generate_text,
    words_of,
)
from tests.support import collect_sorted_rows, read_table_rows


def all_pairs_join(
    texts: dict[int, str | None], width: int, threshold: str
) -> list[tuple]:
    shingles_by_doc = {}
    for doc_id, text in texts.items():
        words = words_of(text)
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles_by_doc[doc_id] = {" ".join(words[i : i + width]) for i in starts}
    min_similarity, edges = Fraction(threshold), []
    for (left_id, left), (right_id, right) in combinations(shingles_by_doc.items(), 2):
        if (overlap := len(left & right)) and overlap >= min_similarity * (
            len(left) + len(right) - overlap
        ):
            edges.append((left_id, right_id))
    roots = reference_connected_components(shingles_by_doc, edges)
    degrees = Counter(node for edge in edges for node in edge)
    return [
        (doc_id, len(shingles), roots[doc_id], degrees[doc_id])
        for doc_id, shingles in shingles_by_doc.items()
    ]


def generate_overlapping_texts() -> list[str | None]:
    """Generate exact and near duplicates, boilerplate, short texts, chained edits and concatenations."""
    rng = random.Random(5)
    base = generate_text(rng, 130)
    boilerplate = generate_text(rng, 60)
    edit_chain = [generate_text(rng, 250)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    passages = [generate_text(rng, 30) for _ in range(30)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[base, base.upper()] * 20,
        *(apply_random_edits(rng, base, rng.randint(1, 4)) for _ in range(70)),
        *(" ".join(base.split()[:length]) for length in range(60, 130, 4)),
        *(
            f"{boilerplate} {generate_text(rng, rng.choice([1, 3, 8, 60]))}"
            for _ in range(60)
        ),
        *(" ".join(rng.choices("ab", k=rng.randint(1, 14))) for _ in range(60)),
        *edit_chain,
        *passages,
        *(
            apply_random_edits(rng, " ".join(passages), num_edits)
            for num_edits in (0, 3, 30)
        ),
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    "width, threshold, block_sets", [(3, "0.9", 400), (5, "0.8", 25)]
)
def test_join_matches_all_pairs_regardless_of_block_size(
    spark, width, threshold, block_sets
):
    texts = dict(enumerate(generate_overlapping_texts()))
    docs = make_documents_df(spark, texts.items())
    joined_df = jaccard_join(docs, width, float(threshold), block_sets=block_sets)
    assert collect_sorted_rows(joined_df) == all_pairs_join(texts, width, threshold)


@pytest.mark.usefixtures("without_broadcast")
def test_low_threshold_join_spans_multiple_bands_without_broadcast(spark):
    texts = dict(enumerate(generate_overlapping_texts()[:150]))
    joined_df = jaccard_join(make_documents_df(spark, texts.items()), 1, 0.3)
    assert collect_sorted_rows(joined_df) == all_pairs_join(texts, 1, "0.3")


@pytest.mark.usefixtures("without_broadcast")
@pytest.mark.parametrize(
    "width, threshold, block_sets", [(3, "0.9", 3), (5, "0.8", 20)]
)
def test_deduplication_keeps_first_document_per_component(
    spark, width, threshold, block_sets
):
    texts = dict(enumerate(generate_overlapping_texts()))
    docs = make_documents_df(spark, texts.items())
    deduplicated_df = drop_near_duplicates(
        docs, width, float(threshold), block_sets=block_sets
    )
    expected_ids = {
        (component,) for _, _, component, _ in all_pairs_join(texts, width, threshold)
    }
    assert collect_sorted_rows(deduplicated_df, "doc_id") == sorted(expected_ids)


def test_large_near_duplicate_cluster_avoids_comparing_all_block_pairs(
    spark, monkeypatch
):
    rng = random.Random(25)
    original_tiles = jaccard._tiles
    block_counts = []

    def spy_tiles(members):
        block_counts.extend(
            blocks for (blocks,) in collect_sorted_rows(members, "blocks")
        )
        return original_tiles(members)

    monkeypatch.setattr(jaccard, "_tiles", spy_tiles)
    base = generate_text(rng, 200)
    outlier = " ".join([*base.split()[:174], generate_text(rng, 26)])
    docs = make_documents_df(
        spark,
        enumerate([outlier, *(apply_random_edits(rng, base, 1) for _ in range(2000))]),
    )
    assert collect_sorted_rows(drop_near_duplicates(docs, block_sets=10), "doc_id") == [
        (0,),
        (1,),
    ]
    assert 2000 < sum(block_counts) < 20 * 2000


def test_similar_documents_query_matches_all_pairs(spark, corpus_dir):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_table_rows(corpus_dir, "documents")
    }
    assert collect_sorted_rows(
        queries.similar_documents(spark, corpus_dir)
    ) == all_pairs_join(texts, 3, "0.9")


def test_deduplication_handles_ties_duplicate_rows_null_ids_and_long_texts(spark):
    long_text = generate_text(random.Random(6), 60_000)
    nine_words = "a b c d e f g h i"
    ten_words = "a b c d e f g h i j"
    retained_rows = [
        (1, ten_words),
        (1, "own"),
        (3, "a b c d e f g"),
        (4, None),
        (5, ""),
        (6, long_text),
        (None, "z"),
    ]
    duplicate_rows = [
        (1, ten_words),
        (2, nine_words),
        (None, ten_words),
        (4, None),
        (7, f"{long_text} end"),
        (None, "z"),
    ]
    extra_fields = {"key": "int", "row": "int", "component_id": "int"}
    docs = make_documents_df(
        spark,
        [(*row, 1, 2, 3) for row in retained_rows + duplicate_rows],
        **extra_fields,
    )
    deduplicated_df = drop_near_duplicates(docs, shingle_words=1, threshold=0.9)
    assert deduplicated_df.dtypes == docs.dtypes
    assert Counter(collect_sorted_rows(deduplicated_df)) == Counter(
        (*row, 1, 2, 3) for row in retained_rows
    )


def test_empty_input_has_no_components(spark):
    assert jaccard_join(make_documents_df(spark, [])).isEmpty()


def test_bitmaps_give_overlap_upper_bounds_and_prune_unrelated_sets():
    rng = random.Random(7)
    base = generate_text(rng, 300)
    texts = [apply_random_edits(rng, base, num_edits) for num_edits in range(20)] + [
        generate_text(rng, 300)
    ]
    shingles = shingle_sets(pa.array(texts), 3)
    left, right = np.triu_indices(len(texts), 1)
    bounds = overlap_bounds(shingles, left, right)
    assert (bounds >= intersection_sizes(shingles, left, right)).all()
    assert (bounds[right == 20] < 200).all()


def test_connected_components_handles_long_shuffled_path_and_star_graph(spark):
    path = random.Random(8).sample(range(200), 200)
    edges = [*zip(path, path[1:]), *((999, leaf) for leaf in range(300, 400)), (5, 5)]
    components_df = connected_components(
        create_literal_df(spark, edges, {"a": "bigint", "b": "bigint"})
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert collect_sorted_rows(components_df) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
