"""All stages of the corpus pipeline on a small corpus.  All texts are made up."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from flowtally.llm.near_copies import near_copy_groups
from flowtally.session import work_dir

CLASHING = ["measures", "kept", "_words", "_lines", "_windows", "_language", "removed_lines", "_removed", "ids", "component", "_own_3"]
VOCABULARY = ["".join(random.Random(i).choices("aeioubcdfglmnprst", k=random.Random(i).randint(2, 8))) for i in range(3000)]


def prose(seed, lines=12, words=9):
    pick = random.Random(seed)
    return "\n".join(" ".join(pick.choices(VOCABULARY, k=words)).capitalize() + "." for _ in range(lines))


def run(spark, rows):
    folder = work_dir(spark, "pipeline-test")
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.select("*", *(F.lit(name).alias(name) for name in CLASHING)).write.parquet(f"{folder}/documents.parquet")
    kept = spark.read.parquet(f"{folder}/documents.parquet")
    columns, seen = kept.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, folder)
        assert kept.columns == columns
        rows = kept.collect()
        assert all(row[c] == c for row in rows for c in CLASHING)
        seen[name] = {row.doc_id: row.text for row in rows}
        assert len(seen[name]) == len(rows) or name != "near copies"
    return seen, corpus_pipeline.run(spark, folder)


def test_stages_keep_what_is_good_with_its_own_columns(spark):
    changed = prose(1, lines=16).split("\n")
    changed[8] = "One changed line here."
    passage = prose(2, lines=8)
    texts = {0: prose(1, lines=16), 1: "\n".join(changed), 2: None, 3: "", 4: "few words", 5: prose(3), 6: f"{prose(4)}\n{passage}", 7: f"{passage}\n{prose(5)}",
             **{i: prose(i) for i in range(10, 60)}}
    rows = [(i, text, "en", "s", len(text or "")) for i, text in texts.items()]
    seen, packed = run(spark, rows + [(5, prose(3), "en", "s", len(prose(3)))] * 2)
    assert seen["quality"].keys() == seen["language"].keys() == texts.keys() - {2, 3, 4}
    assert seen["passages"].keys() == texts.keys() - {1, 2, 3, 4}  # four words of the changed copy were left
    assert seen["passages"][6] == texts[6] and seen["passages"][7] == prose(5)
    assert seen["near copies"].keys() == texts.keys() - {1, 2, 3, 4}
    assert {r.doc_id for r in packed.collect()} == seen["near copies"].keys()


def test_an_empty_table_gives_an_empty_result(spark):
    seen, packed = run(spark, [])
    assert not any(seen.values()) and packed.count() == 0


@pytest.mark.parametrize("others", [0, 1])
def test_a_large_group_beside_an_unlinked_text(spark, others):
    words = prose(7, lines=30).split()
    texts = [" ".join([*words[:i % 250], f"x{i}", *words[i % 250:]]) for i in range(300)] + [" ".join(words[:150] + prose(8, 20).split())] * others
    found = near_copy_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: 0 if i < 300 else 300 for i in range(len(texts))}
