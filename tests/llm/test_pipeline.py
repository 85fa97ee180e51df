"""Stages of the corpus pipeline on small made-up tables with repeated and missing ids."""

from pathlib import Path

from corpus_pipeline import drop_near_copies, pack
from linepulse.llm.tables import keep


def test_one_row_of_each_class_of_near_copies_stays(spark):
    a, b, c, d = (" ".join(f"{letter}{i}" for i in range(80)) for letter in "abcd")
    rows = [(1, a), (1, a), (7, a + " more"), (4, b), (5, b + " more"), (5, c), (None, d), (None, d + " more"), (None, d),
            (8, ""), (8, ""), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [tuple(r) for r in drop_near_copies(spark, docs, "").collect()]
    of_d = [row for row in kept if row[1] and row[1].startswith(d)]
    assert len(of_d) == 1 and of_d[0][0] is None
    assert sorted((row for row in kept if row not in of_d), key=str) == sorted(
        [(1, a), (4, b), (5, c), (8, ""), (8, ""), (9, None)], key=str)


def test_sequences_are_stored_by_length(spark):
    docs = spark.createDataFrame([(1, "one two three"), (2, None), (None, "word " * 5000)], "doc_id long, text string")
    packed = keep(pack(spark, docs, ""), "packed")
    folders = {Path(name.removeprefix("file:")).parent.name for name in packed.inputFiles()}
    rows = packed.collect()
    assert folders == {f"length={row.length}" for row in rows} and "length=4096" in folders
    assert all(len(row.ids) == 4 * row.length for row in rows)
    assert sum(row.length for row in rows if row.doc_id is None) == next(row.doc_tokens for row in rows if row.doc_id is None)
    assert len({row.sequence_id for row in rows}) == len(rows)
