"""Columns of a caller that are named like those an operator uses."""

from citylake.llm import decontamination, infilling, line_dedup, near_duplicates, quality, toxicity
from citylake.llm.repeated_passages import remove_repeated_passages

NAMES = ["r1", "_gone", "_other", "_found", "_scored", "row", "cut", "id", "twin"]


def test_columns_of_any_name_survive(spark):
    # Made up: the second text repeats the first line of the first one.
    texts = [(1, "a line that comes again\nand one of its own"), (2, "a line that comes again\nquite another thing")]
    docs = spark.createDataFrame([(*t, *NAMES) for t in texts], ["doc_id", "text", *NAMES])
    known = spark.createDataFrame([("good text", 1), ("bad text", 0)], "text string, label int")
    made = {
        "lines": line_dedup.dedup_lines(docs), "near": near_duplicates.drop_near_duplicates(docs),
        "benchmark": decontamination.find_contamination(docs, spark.createDataFrame([("b", "quite another thing")], "item_id string, text string")),
        "toxicity": toxicity.score_toxicity(docs, toxicity.train(known)), "quality": quality.score_quality(docs, quality.train(known)),
        "infilling": infilling.rearrange(docs), "passages": remove_repeated_passages(docs)}
    for name, found in made.items():
        rows = found.orderBy("doc_id").collect()
        assert [r.doc_id for r in rows] == [1, 2] and all([r[c] for c in NAMES] == NAMES for r in rows), name
        if name == "lines":
            assert [r.n_dropped for r in rows] == [0, 1]
        if name == "benchmark":
            assert [r.n_hit for r in rows] == [0, 3]
