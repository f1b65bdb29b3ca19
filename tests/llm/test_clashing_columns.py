"""Tables whose columns have the names that operators use themselves; all texts are made up for the tests."""

import random

from cardvault.llm.near_duplicates import drop_near_duplicates
from cardvault.llm.repeated_bytes import trim_repeated_passages
from cardvault.llm.sentence_spans import remove_repeated_passages
from tests.llm import brute_force as plain


def table(spark):
    text = "The bridge is closed. It rained all day long. Nobody came to see us there. We went home in the end."
    rows = [(i, text, "a", "b", "c", "d", "e", "f") for i in (1, 2)] + [(None, text, "a", "b", "c", "d", "e", "f")] * 3
    return spark.createDataFrame(rows, "doc_id long, text string, id string, ID_ string, spans string, row string, marks string, _id string")


def test_other_columns_may_have_any_names(spark):
    documents = table(spark)
    assert drop_near_duplicates(documents).count() == 4
    for found in (remove_repeated_passages(documents), trim_repeated_passages(documents, length=20)):
        assert found.columns[:-1] == documents.columns
        assert {tuple(row)[2:8] for row in found.collect()} == {("a", "b", "c", "d", "e", "f")}


def test_long_texts_are_trimmed_in_windows(spark, monkeypatch):
    from cardvault.llm import repeated_bytes

    draw = random.Random(3)
    passage = "".join(draw.choice("abc ") for _ in range(300))
    rows = [(i, "".join(draw.choice("abc ") for _ in range(draw.randrange(90))) + passage[i:300 - i] * (i % 3)) for i in range(12)]
    monkeypatch.setattr(repeated_bytes, "WINDOW", 64)
    data, documents = dict(rows), spark.createDataFrame(rows, "doc_id long, text string")
    found = {}
    # Tasks import the module anew, so the stages are run here.
    import pyarrow as pa
    batch = pa.RecordBatch.from_pydict({"doc_id": list(data), "row": list(data), "text": list(data.values())})

    class Table:
        sparkSession = spark

        @staticmethod
        def mapInArrow(run, schema):
            return pa.Table.from_batches(run(iter([batch])))

    stretches = repeated_bytes._stretches(Table, 40).to_pylist()
    for row in stretches:
        text = data[row["doc_id"]].encode()
        for start in range(row["start"], row["start"] + row["starts"]):
            found.setdefault(text[start:start + 40], set()).add(row["anchor"])
    passages = {t[i:i + 40] for t in (text.encode() for text in data.values()) for i in range(len(t) - 39)}
    assert set(found) == passages and all(len(anchors) == 1 for anchors in found.values())
    expected = plain.trimmed(rows, 40, True)
    trimmed = {row.doc_id: row.trimmed for row in trim_repeated_passages(documents, length=40).collect()}
    assert {doc: (row.kept, row.n_removed, row.n_spans) for doc, row in trimmed.items()} == expected
