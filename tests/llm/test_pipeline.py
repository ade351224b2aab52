"""The corpus pipeline on a small table: what each stage takes out, and what is left at the end."""

import os
import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the vocabulary files")
def test_pipeline_keeps_clean_documents(spark, tmp_path):
    pick = random.Random(12)

    def prose(lang, words):  # made up for the test
        common = {"en": "the of and to in is that was for with his they are this from have which when",
                  "de": "der die und das ist nicht mit ein auf sich auch dem werden haben wurde oder aber"}[lang].split()
        return " ".join(w if k % 12 else w + "." for k, w in enumerate(pick.choice(common) + pick.choice(["", "", "s", "e", "ing"]) for _ in range(words)))

    item = prose("en", 40)
    clean = [prose(lang, 150) for lang in ("en", "de") for _ in range(25)]
    noise = "".join(pick.choices("abcdefghijklmnopqrstuvwxyz     ", k=1500))
    rows = [*clean, clean[3], clean[4] + " again", f"{prose('en', 80)} {item} {prose('en', 80)}", noise, None, ""]
    lang = ["en"] * 25 + ["de"] * 25 + [None] * 6
    docs = spark.createDataFrame([(i, t, own, "web", len(t or "")) for i, (t, own) in enumerate(zip(rows, lang))],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    left = {row.doc_id: row.n_tokens for row in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert left.keys() == set(range(50)) and all(left.values())
