from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from closepass.llm.quality_rules import RULES, ablation, keep_good_texts, measure_text, passes, quality_ledger

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_definition(text: str) -> tuple[int, ...]:
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines),
        len(lines) - len(set(lines)), len(repeated), sum(bool(re.search(r"[A-Za-z]|[^\x00-\x7f]", w)) for w in words),
        len(re.findall("[A-Z]", text)), len(re.findall("[a-z]", text)),
    )


def test_measurements_by_definition():
    rng = random.Random(5)
    for _ in range(300):
        text = "".join(rng.choices(["a ", "b ", "Cé d ", "#1\n", "\n", "\x1c ", "|\t", "b a "], k=rng.randint(0, 80)))
        assert measure_text(text) == by_definition(text), repr(text)
    assert measure_text(None) == (0,) * 9


def test_ledger_policies_and_ablation(make):
    rng = random.Random(1)
    clean = " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(100))
    loud = clean.upper()
    rows = [(1, clean), (2, loud), (3, None), (4, "short text"), (5, loud.replace(" ", "*** ")), (5, clean), (None, clean)]
    df = make([(*r, 0) for r in rows], "doc_id long, text string, failures int")
    ledger = quality_ledger(df)
    kept = {(r["id"], r["failures"]) for r in ledger.filter(passes(F.col("failures"))).collect()}
    assert kept == {(1, 0), (5, 0), (None, 0)}
    got = {r["rule"]: (r["failed"], r["only_this"]) for r in ablation(ledger).collect()}
    assert got["capitals"] == (2, 1) and got["symbols"] == (1, 0) and got["few_words"] == (2, 2)
    assert set(got) == set(RULES)
    good = keep_good_texts(df)
    assert good.columns == df.columns and good.count() == 3
    assert quality_ledger(df.limit(0)).count() == 0


def test_agrees_with_quality_labels(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet").filter("quality is not null")
    ledger = quality_ledger(docs).filter("n_words >= 20").withColumn("kept", passes(F.col("failures")))
    shares = {
        r["quality"]: r["share"]
        for r in ledger.join(labels, ledger["id"] == labels["doc_id"]).groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()
    }
    assert shares[1] > 0.97 and shares[0] < 0.35
