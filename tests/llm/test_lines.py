"""Dropped lines against a count over all lines in memory."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from shoplens.llm import lines
from tests.llm.texts import ODD_TEXTS, documents


def plain_key(line: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))


def plain_drop(texts: dict[int, str | None]) -> dict[int, tuple[str | None, int, int]]:
    holders = defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            if len(plain_key(line)) >= 40:
                holders[plain_key(line)].add(i)
    out = {}
    for i, text in texts.items():
        split = (text or "").split("\n")
        kept = [x for x in split if len(holders[plain_key(x)]) < 5 or i == max(holders[plain_key(x)])]
        out[i] = ("\n".join(kept) if text is not None else None, len(split), len(split) - len(kept))
    return out


def test_matches_plain_count(spark):
    rng = random.Random(8)
    shared = [c * rng.randint(36, 44) for c in "abcdefgh"] + ["é" * 39, "é" * 40, "Long line, " * 4 + "end"]
    texts = []
    for i in range(80):
        parts = [rng.choice(["", " ", "\t"]) + rng.choice([str.upper, str])(rng.choice(shared)) + rng.choice(["", "\r"]) for _ in range(rng.randint(0, 4))]
        texts.append("\n".join([*parts, f"own line of document {i}"]))
    texts += ODD_TEXTS
    docs = documents(spark, texts).withColumn("n_lines", F.lit("clash"))
    for batches in (1, 7):
        kept = lines.drop_repeated_lines(docs, batches=batches)
        assert kept.columns == [*docs.columns[:-1], "n_lines", "n_dropped"]
        found = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in kept.collect()}
        assert found == plain_drop(dict(enumerate(texts)))


def test_empty_table_and_null_ids(spark):
    docs = documents(spark, ["shared line that is long enough to be a key"] * 6)
    assert lines.drop_repeated_lines(docs.filter("false")).count() == 0
    assert lines.drop_repeated_lines(docs.withColumn("doc_id", F.lit(None).cast("long"))).agg(F.sum("n_dropped")).first()[0] == 0
    assert lines.drop_repeated_lines(docs).filter("n_dropped = 0").select("doc_id").collect() == [(5,)]


def test_later_documents_meet_earlier_runs(spark, tmp_path):
    known, new = "a line that the first documents share and keep once", "a line that only later documents share among them"
    docs = documents(spark, [known] * 6 + [f"{new}\n{known}"] * 5 + [f"{new[:-1]}\n{known.upper()}"])
    first, later = docs.filter("doc_id < 6"), docs.filter("doc_id >= 6")
    for _ in range(2):  # the second time changes nothing
        found = lines.drop_repeated_lines(first, runs_dir=str(tmp_path / "runs"))
        assert sorted((r.doc_id, r.n_dropped) for r in found.collect()) == [(i, int(i < 5)) for i in range(6)]
    for _ in range(2):
        found = lines.drop_repeated_lines(later, runs_dir=str(tmp_path / "runs"))
        assert {r.doc_id: r.text for r in found.collect()} == {i: "" for i in range(6, 10)} | {10: new, 11: new[:-1]}


def test_runs_are_joined_as_they_lie(spark):
    runs, rng, kept = lines.LineRuns(spark, fanout=3), random.Random(5), {}
    for keeper in range(7):
        keys = {rng.randint(-60, 60) for _ in range(30)}
        runs.add_new(spark.createDataFrame([(k, keeper) for k in keys], "key long, keeper long"))
        kept = {k: keeper for k in keys} | kept
    assert dict(runs.all().collect()) == kept and runs.all().count() == len(kept)
    assert [len(level) for level in runs.levels] == [1, 2]
    with runs._sorted_runs() as tables:
        keys = spark.range(-80, 80).select(F.col("id").alias("key")).groupBy("key").count()
        found = runs.missing(keys, tables)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert plan.count("SortMergeJoin") == 3
        assert plan.count("Exchange") == 1 and plan.count("Sort [") == 1  # those of the new keys
        assert {r.key for r in found.collect()} == set(range(-80, 80)) - kept.keys()
