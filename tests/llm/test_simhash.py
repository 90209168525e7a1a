"""Fingerprints and groups against all pairs compared one by one."""

from __future__ import annotations

import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from shoplens.llm import components, simhash
from tests.llm.texts import ODD_TEXTS, documents, random_texts


def plain_fingerprint(text: str | None, n: int) -> int:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints: dict[int, int], distance: int) -> dict[int, int]:
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in prints:
        for j in prints:
            if i < j and (prints[i] ^ prints[j]).bit_count() <= distance:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in prints}


def test_groups_match_all_pairs(spark):
    texts = random_texts(60, 1) + ODD_TEXTS
    texts += [t + " more" for t in texts[:20]] + texts[:15]
    rows = {r.doc_id: r for r in simhash.simhash_groups(documents(spark, texts)).collect()}
    prints = {i: plain_fingerprint(t, 3) for i, t in enumerate(texts)}
    assert {i: int(r.fingerprint, 16) for i, r in rows.items()} == prints
    assert all(len(r.fingerprint) == 16 for r in rows.values())
    assert {i: r.component_id for i, r in rows.items()} == groups(prints, 2)


@pytest.mark.parametrize("distance", [1, 2])
@pytest.mark.parametrize("pairs_up_to", [1, 8])
def test_links_connect_what_all_pairs_connect(spark, distance, pairs_up_to):
    """Chains and crowds of near fingerprints, whether pairs are listed or linked through points around them."""
    rng = random.Random(distance)
    prints = {rng.getrandbits(64) for _ in range(40)}
    for start in list(prints)[:6]:
        for _ in range(25):
            start ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 3)))
            prints.add(start)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    frame = spark.createDataFrame([(p,) for p in signed], "print long")
    links = [(r.a, r.b) for r in simhash.fingerprint_links(frame, distance, pairs_up_to).collect()]
    mask = (1 << 64) - 1
    assert all(((a & mask) ^ (b & mask)).bit_count() <= distance for a, b in links)
    found = simhash.connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    roots = {p: p for p in signed} | {r.node: r.root for r in found}
    assert _same_sets(roots, groups({p: p & mask for p in signed}, distance))


def _same_sets(a: dict, b: dict) -> bool:
    sets = lambda roots: {frozenset(k for k in roots if roots[k] == r) for r in set(roots.values())}
    return sets(a) == sets(b)


def test_empty_table_and_null_ids(spark):
    docs = documents(spark, ["a b c"])
    assert simhash.simhash_groups(docs.filter("false")).count() == 0
    nulls = docs.withColumn("doc_id", F.lit(None).cast("long"))
    assert [r.component_id for r in simhash.simhash_groups(nulls).collect()] == [None]


def test_no_table_goes_through_the_driver(spark, monkeypatch):
    """Tables that grow with the documents are joined by sort-merge joins, however small Spark thinks they are."""
    plans = []

    def written(df, name, write=simhash.written):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, name)

    monkeypatch.setattr(simhash, "written", written)
    monkeypatch.setattr(components, "written", written)
    texts = random_texts(30, 2)
    written(simhash.simhash_groups(documents(spark, texts + [t + " more" for t in texts] + texts[:5])), "groups")
    assert sum("SortMergeJoin" in plan for plan in plans) >= 4
    assert not [plan for plan in plans if "Broadcast" in plan]
