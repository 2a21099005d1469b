import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, get_data_folder, rows
from tillstar.errors import InputError
from tillstar.llm.bit_planes import find_hamming_pairs
from tillstar.llm.linking import assign_tiles
from tillstar.llm.queries import near_duplicate_texts
from tillstar.llm.simhash import (
    SimHash,
    drop_near_duplicates,
    find_near_duplicate_groups,
)


def fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, 1)) if words]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_groups(docs: list[tuple]) -> list[tuple]:
    fingerprints = [fingerprint(text) for _, text in docs]
    groups = [{i} for i in range(len(docs))]
    for a, b in combinations(range(len(docs)), 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4 and groups[
            a
        ] is not groups[b]:
            merged = groups[a] | groups[b]
            groups = [
                merged if i in merged else group for i, group in enumerate(groups)
            ]
    group_ids = [
        min({docs[i][0] for i in group} - {None}, default=None) for group in groups
    ]
    return [
        (doc_id, *rest) for (doc_id, _), *rest in zip(docs, fingerprints, group_ids)
    ]


def perturb_text(text: str, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    words[rng.randrange(len(words))] = f"edit{seed}"
    return " ".join(words)


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8])
@pytest.mark.parametrize("key_mask", [0, 0b111, 0xFFFF << 48])
def test_hamming_pairs_match_brute_force(radius, key_mask):
    rng = random.Random(radius)
    centres = [rng.getrandbits(64) for _ in range(4)]
    bit_flips = [rng.sample(range(64), rng.randrange(6)) for _ in range(333)]
    hashes = [rng.choice(centres) ^ sum(1 << bit for bit in bits) for bits in bit_flips]
    batches = find_hamming_pairs(np.array(hashes, np.uint64), key_mask, radius)
    actual = sorted(tuple(sorted(pair)) for batch in batches for pair in zip(*batch))
    bit_diffs = {
        (a, b): hashes[a] ^ hashes[b] for a, b in combinations(range(len(hashes)), 2)
    }
    assert actual == [
        pair
        for pair, diff in bit_diffs.items()
        if diff.bit_count() <= radius and not diff & key_mask
    ]


@pytest.mark.parametrize("settled", [0, 100])
def test_tiles_are_bounded_and_cover_each_unresolved_pair_once(spark, settled):
    members = spark.range(130).withColumn("group", F.least(F.col("id") % 13, F.lit(2)))
    tiles = {}
    for row in assign_tiles(
        members, ["group"], F.col("id"), 15, F.col("id") < settled
    ).collect():
        tiles.setdefault((row.group, row.tile), []).append(row)
    covered_pairs = [
        (a.id, b.id)
        for tile in tiles.values()
        for a, b in combinations(sorted(tile), 2)
        if (a.side != b.side or a.inner) and b.id >= settled
    ]
    pairs = combinations(members.collect(), 2)
    expected = [
        (a.id, b.id) for a, b in pairs if a.group == b.group and b.id >= settled
    ]
    assert sorted(covered_pairs) == expected and max(map(len, tiles.values())) < 50


@pytest.mark.parametrize("method", [SimHash(), SimHash(key_blocks=1, side_rows=16)])
def test_near_duplicate_groups_match_brute_force(spark, as_on_a_cluster, method):
    edit_chain = [generate_text(1, 150)]
    for seed in range(60):
        edit_chain.append(perturb_text(edit_chain[-1], seed))
    variants = [perturb_text(generate_text(2, 200), seed) for seed in range(200)]
    texts = [
        *edit_chain,
        *variants,
        *[generate_text(3, 40)] * 50,
        generate_text(4, 20_000),
        *EDGE_CASE_TEXTS,
        "one two THREE",
    ]
    docs = [
        *enumerate(texts),
        (0, texts[0]),
        (1, "one"),
        (None, texts[5]),
        (None, "all alone"),
    ]
    groups_df = find_near_duplicate_groups(
        with_clashing_columns(documents(spark, docs)), method
    )
    assert_same_rows(
        [
            (doc_id, simhash % 2**64, group_id)
            for doc_id, simhash, group_id in rows(groups_df)
        ],
        brute_force_groups(docs),
    )


def test_deduplication_keeps_one_row_per_group(spark):
    a, b, c = (generate_text(seed, 900) for seed in range(3))
    input_rows = [
        (4, a),
        (4, a),
        (None, a),
        (9, a + " end"),
        (4, b),
        (None, c),
        (7, None),
        (8, ""),
    ]
    docs = with_clashing_columns(documents(spark, input_rows)).withColumn(
        "tags", F.create_map()
    )
    result = drop_near_duplicates(docs)
    assert result.columns == docs.columns
    assert_same_rows(
        rows(result, "doc_id", "text"), [(4, a), (4, b), (None, c), (7, None)]
    )


def test_handles_empty_input_and_rejects_invalid_radius(spark):
    empty_df = documents(spark, [])
    assert (
        rows(find_near_duplicate_groups(empty_df))
        == rows(drop_near_duplicates(empty_df))
        == []
    )
    with pytest.raises(InputError):
        SimHash(radius=64).key_masks()


def test_query_matches_brute_force(spark):
    expected = brute_force_groups(
        [(row["doc_id"], row["text"]) for row in read_sample_rows("documents")]
    )
    actual = rows(near_duplicate_texts(spark, get_data_folder("sf0.001")))
    assert actual == sorted(
        (doc_id, f"{simhash:016x}", group_id) for doc_id, simhash, group_id in expected
    )
