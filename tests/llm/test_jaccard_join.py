import random
import string
from itertools import combinations

import pytest

from barlytics.llm import jaccard_index, jaccard_join
from barlytics.llm.jaccard_join import (
    find_components,
    drop_near_duplicates,
    find_similar_sets,
)
from barlytics.llm.shingles import Similarity
from tests.build import create_df
from tests.compare import collect_tuples
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    prose,
    split_words,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingle_set(text, width):
    words = split_words((text or "").translate(ASCII_LOWERCASE_TABLE))
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + width]) for start in starts)


def find_similar_pairs(shingle_sets, threshold_pct):
    pairs = combinations(enumerate(shingle_sets), 2)
    return {
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= threshold_pct * len(a | b)
    }


def brute_force_clusters(texts, width, threshold_pct):
    shingle_sets = [shingle_set(text, width) for text in texts]
    labels = list(range(len(texts)))
    for i, j in find_similar_pairs(shingle_sets, threshold_pct):
        low, high = sorted((labels[i], labels[j]))
        labels = [low if label == high else label for label in labels]
    return [
        (n, len(shingles), labels[n], labels.count(labels[n]))
        for n, shingles in enumerate(shingle_sets)
    ]


def make_near_duplicate_texts(seed):
    """Generate borderline near-duplicates, an edit chain, a large cluster and shared boilerplate."""
    rng = random.Random(seed)
    texts = [*EDGE_CASE_TEXTS[:-1], "", "ONE", "É", "é"]
    for length in (5, 12, 25, 40, 80, 150, 400):
        base = prose(rng, length)
        texts += [
            base,
            base.upper(),
            *[apply_random_edits(rng, base, 1 + n * length // 150) for n in range(8)],
        ]
        texts += [
            " ".join(split_words(base)[: length * pct // 100])
            for pct in range(70, 100, 4)
        ]
    edit_chain = [prose(rng, 100)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    cluster_base = prose(rng, 120)
    boilerplate = prose(rng, 60)
    texts += [
        *edit_chain,
        *[apply_random_edits(rng, cluster_base, rng.randint(1, 4)) for _ in range(90)],
    ]
    texts += [f"{boilerplate} {prose(rng, rng.randint(2, 30))}" for _ in range(60)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("percent", [50, 80, 85, 100])
def test_compatible_set_sizes_share_band_with_sufficient_depth(percent):
    similarity = Similarity(4, percent / 100)
    for small_size in range(1, 300):
        band = list(similarity.bands(small_size))[-1]
        for large_size in range(small_size, small_size * 100 // percent + 1):
            (other_band,) = [
                b for b in similarity.bands(large_size) if b.number == band.number
            ]
            min_overlap = -(-percent * (small_size + large_size) // (100 + percent))
            assert small_size + large_size - 2 * min_overlap < min(
                band.depth, other_band.depth
            )
            assert (
                max(band.depth, other_band.depth)
                <= band.segments
                == other_band.segments
            )


@pytest.mark.parametrize(
    "width, percent, block_shingles", [(4, 85, 500_000), (5, 80, 900)]
)
def test_components_match_brute_force(spark, scattered, width, percent, block_shingles):
    texts = make_near_duplicate_texts(percent)
    components_df = find_components(
        documents(spark, texts), Similarity(width, percent / 100), block_shingles
    )
    assert collect_tuples(components_df) == brute_force_clusters(texts, width, percent)


@pytest.mark.parametrize(
    "width, percent, block_shingles", [(4, 85, 1500), (2, 60, 500_000)]
)
def test_finds_each_similar_pair_once(spark, width, percent, block_shingles):
    texts = make_near_duplicate_texts(width)
    shingle_sets = [shingle_set(text, width) for text in texts]
    result = find_similar_sets(
        documents(spark, texts), Similarity(width, percent / 100), block_shingles
    )
    sets_by_id = {
        bytes(row.set_id): shingle_sets[row.doc_id] for row in result.members.collect()
    }
    pairs = []
    for row in result.pairs.collect():
        a = sets_by_id[bytes(row.set_id)]
        b = sets_by_id[bytes(row.other_set_id)]
        assert (row.n_shared, row.n_union) == (len(a & b), len(a | b))
        pairs.append(frozenset([a, b]))
    expected = {
        frozenset([shingle_sets[i], shingle_sets[j]])
        for i, j in find_similar_pairs(shingle_sets, percent)
    }
    assert set(pairs) == {pair for pair in expected if len(pair) == 2}
    assert len(pairs) == len(set(pairs))


def test_index_has_full_recall_and_prunes_boilerplate_matches(spark):
    rng = random.Random(6)
    similarity = Similarity(4, 0.85)
    boilerplate = prose(rng, 200)
    boilerplate_texts = [f"{boilerplate} {prose(rng, 75)}" for _ in range(100)]
    texts = [*make_near_duplicate_texts(7), *boilerplate_texts]
    docs_df = documents(spark, texts)
    candidates_df = jaccard_index.find_candidate_sets(
        jaccard_index.compute_signatures(docs_df, similarity), docs_df
    )
    sets_by_node = {
        row.node: shingle_set(row.text, 4) for row in candidates_df.collect()
    }
    probe_buckets, index_buckets = {}, {}
    for row in jaccard_index.build_candidate_buckets(
        candidates_df, similarity
    ).collect():
        (probe_buckets if row.probes else index_buckets).setdefault(
            sets_by_node[row.node], set()
        ).add(row.bucket)

    sets = [shingle_set(text, 4) for text in texts]
    for a, b in (
        (sets[i], sets[j])
        for i, j in find_similar_pairs(sets, 85)
        if sets[i] != sets[j]
    ):
        assert (
            probe_buckets[a] & index_buckets[b] and probe_buckets[b] & index_buckets[a]
        )
    # Whole-segment signatures cannot distinguish the boilerplate texts; deletion neighbourhoods can.
    assert sum(shingles in sets_by_node.values() for shingles in sets[-100:]) > 50
    assert sum(shingles in probe_buckets for shingles in sets[-100:]) == 0


def test_tile_count_is_linear_for_large_near_duplicate_cluster(spark, monkeypatch):
    tile_counts = []
    original_verify = jaccard_join.verify

    def verify_spy(tiles_df, *args, **kwargs):
        tile_counts.append(tiles_df.count())
        return original_verify(tiles_df, *args, **kwargs)

    monkeypatch.setattr(jaccard_join, "verify", verify_spy)
    base = prose(random.Random(8), 200)
    docs_df = documents(spark, [f"{base} copy{n}" for n in range(400)])
    assert collect_tuples(
        find_components(docs_df, block_shingles=2000).select("component_id").distinct()
    ) == [(0,)]
    assert 30 <= sum(tile_counts) <= 40


def test_compares_full_texts_when_tiles_exceed_batch_size(spark):
    rng = random.Random(26)
    prefix = prose(rng, 50_000)
    base_suffix = prose(rng, 10_000)
    suffixes = [
        *[apply_random_edits(rng, base_suffix, 20) for _ in range(7)],
        prose(rng, 9000),
    ]
    texts = [f"{prefix} {suffix}" for suffix in suffixes]
    components_df = find_components(documents(spark, texts), block_shingles=10**6)
    assert collect_tuples(components_df, "component_id") == [(0,)] * 7 + [(7,)]


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix, num_shingles):
        return " ".join(f"{prefix}{n}" for n in range(num_shingles + 3))

    texts = [
        make_text("a", 20),
        make_text("a", 17),
        make_text("b", 100),
        make_text("b", 84),
    ]
    components_df = find_components(documents(spark, texts), Similarity(4, 0.85))
    assert collect_tuples(components_df, "doc_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
    ]


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    a, b = (prose(random.Random(seed), 100) for seed in (9, 10))
    rows = [
        (None, a),
        (4, f"{a} more"),
        (4, f"{a} more"),
        (7, a),
        (4, b),
        (8, ""),
        (9, None),
    ]
    deduped_df = drop_near_duplicates(create_df(spark, DOCS_SCHEMA, rows))
    assert collect_tuples(deduped_df) == [
        *sorted([(4, f"{a} more"), (4, b)]),
        (8, ""),
        (9, None),
    ]
