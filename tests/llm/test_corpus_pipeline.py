"""All stages from documents to packed sequences on small made-up texts."""

from __future__ import annotations

import corpus_pipeline

#: Ordinary prose, made up for this test.
PROSE = ("The baker opens her shop before dawn and puts the first loaves on a wooden shelf by the "
         "window. Fishermen come in for coffee, talk about the wind, and leave with warm bread "
         "under their coats. By eight o'clock children press their noses to the glass, since "
         "every Friday there are small buns with raisins. When the last tray is empty, she "
         "sweeps the floor, counts the coins and walks home along the harbour.")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_one_of_each_copy_is_packed(spark, tmp_path):
    rows = [(1, PROSE, "en", "a", len(PROSE)), (2, PROSE, "en", "b", len(PROSE)),
            (3, "too short", "en", "a", 9), (4, None, None, None, None), (5, "", "en", "a", 0)]
    for name, data in (("some", rows), ("none", [])):
        folder = f"{tmp_path}/{name}"
        spark.createDataFrame(data, SCHEMA).write.parquet(f"{folder}/documents.parquet")
        pieces = corpus_pipeline.run(spark, folder).collect()
        full = [p for p in pieces if p.length > 1]
        assert [p.doc_id for p in full] == [1] * bool(data)
