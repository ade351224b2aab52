"""Operators that judge or encode single texts, against plain versions of the same definition."""

import hashlib
import os
import random
import re
from collections import Counter

import sentencepiece
import tokenizers

from tradescreen.llm import bpe, language_id, quality_classifier, quality_rules, token_counts
from tradescreen.llm.queries import tokenizer_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# made up for the tests: nulls, blanks, repeats, odd characters and long texts
ODD = [None, "", " \n\t", "a", "a a", "Hello <|endoftext|>World's 12½", "\x00\x1c\x85 É ﬁ 中文 İ 😀 é", "aaaaaaa aaaa",
       "one two three four five six\n" * 40, "one two three four five six\n" * 40, "word " * 9000, "x" * 5000,
       "| a | b | # $ | " * 30, "SHOUT!! IT!! " * 20]


def by_id(frame):
    return {row.doc_id: row for row in frame.collect()}


def test_token_counts_match_the_library(texts):
    path = tokenizer_file("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    found = by_id(token_counts.count_tokens(texts(ODD), path))
    for i, text in enumerate(ODD):
        count = len(model.encode(text or ""))
        assert (found[i].n_tokens, found[i].n_bytes) == (count, len((text or "").encode()))
        assert found[i].over_limit == (count > 4096)
    assert len(token_counts.cut_text("word " * 9000)) > 1


def test_encoding_matches_the_library_and_decodes(texts):
    path = tokenizer_file("word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(path)
    found = by_id(bpe.encode_documents(texts(ODD), path))
    for i, text in enumerate(ODD):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[i].ids == ids
        assert found[i].decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def plain_counts(text):
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    runs = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    covered = {i + k for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(covered))


def test_quality_rules_count_and_reject(texts):
    prose = "The library opens at nine and closes at five, but on Sundays it stays shut all day."
    rows = [*ODD, prose]
    found = by_id(quality_rules.judge_quality(texts(rows)))
    for i, text in enumerate(rows):
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == plain_counts(text)
        assert row.base_failed == (row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words)
    assert [i for i in found if found[i].kept] == [len(ODD)]
    kept = quality_rules.with_good_quality(texts(rows))
    assert [tuple(row) for row in kept.collect()] == [(len(ODD), prose, "n", "x")]


def test_rule_order_does_not_change_verdicts(texts):
    rows = texts([f"{mark} " * 12 + "some plain words that differ " + str(i) for i, mark in enumerate(["#", "WHAT!!", "ok", "7"])])
    turned = dict(reversed(quality_rules.RULES.items()))
    verdicts = [{r.doc_id: r.kept for r in quality_rules.judge_quality(rows, rules).collect()}
                for rules in (quality_rules.RULES, turned)]
    assert verdicts[0] == verdicts[1]


def made_up_texts(language, count, seed):
    """Sentences of frequent words, made up for the tests."""
    words = {"en": "the of and to in is that was for with his they are this from have which when",
             "de": "der die und das ist nicht mit ein auf sich auch dem werden haben wurde oder aber"}[language].split()
    pick = random.Random(seed)
    return [" ".join(pick.choices(words, k=40)) + "." for _ in range(count)]


def test_languages_are_told_apart(spark, texts):
    rows = [(i, text, lang) for lang, start in (("en", 0), ("de", 100)) for i, text in enumerate(made_up_texts(lang, 30, start), start)]
    training = spark.createDataFrame([*rows, (998, None, "en"), (999, "12", None)], "doc_id long, text string, lang string")
    dictionaries = language_id.language_dictionaries(training)
    assert sorted(dictionaries) == ["de", "en"]
    unseen = [*made_up_texts("en", 10, 7), *made_up_texts("de", 10, 8), None, "", "½ ² ①"]
    found = by_id(language_id.identify_languages(texts(unseen), dictionaries))
    assert [found[i].lang_pred for i in range(23)] == ["en"] * 10 + ["de"] * 10 + ["und"] * 3
    assert [i for i in found if found[i].rejected] == [20, 21, 22]
    kept = language_id.with_known_language(texts(unseen), dictionaries)
    assert kept.columns == ["doc_id", "text", "words", "node"] and kept.count() == 20
    assert {row.lang_pred for row in language_id.identify_languages(texts(["abc"]), {}).collect()} == {"und"}


def test_texts_in_no_known_language_are_rejected(texts):
    # random letters, made up for the test
    pick = random.Random(6)
    noise = [" ".join("".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=pick.randint(2, 9))) for _ in range(words))
             for words in (100, 250, 1000) for _ in range(10)]
    prose = [" ".join(made_up_texts(lang, count, 9)) for lang in ("en", "de") for count in (1, 8, 30)]
    dictionaries = {lang: " ".join(made_up_texts(lang, 200, 1)).lower().encode() for lang in ("en", "de")}
    found = by_id(language_id.identify_languages(texts([*noise, *prose, "the " * 1000]), dictionaries))
    assert [i for i in found if not found[i].rejected] == list(range(len(noise), len(noise) + len(prose) + 1))


def test_quality_classifier_on_held_out_labels(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = (spark.read.parquet(f"{data}/{name}.parquet") for name in ("documents", "labels"))
    model = quality_classifier.train_quality_model(docs, labels.where("doc_id % 3 > 0"))
    rows = quality_classifier.score_quality(docs, model).join(labels, "doc_id").where("doc_id % 3 = 0").collect()
    assert sum(row.predicted == row.quality for row in rows) >= 0.95 * len(rows)


def test_quality_classifier_without_labels_of_both_kinds(texts):
    docs = texts(["good text", None, ""])
    model = quality_classifier.train_quality_model(docs, docs.selectExpr("doc_id", "1 as quality"))
    scores = [row.score for row in quality_classifier.score_quality(docs, model).collect()]
    assert len(set(scores)) == 1 and 0.5 < scores[0] < 1


def test_empty_tables(texts):
    none = texts(["x"]).where("doc_id < 0")
    assert token_counts.count_tokens(none, tokenizer_file("piece_bpe_32k.model")).count() == 0
    assert bpe.encode_documents(none, tokenizer_file("word_bpe_49k.json")).count() == 0
    assert quality_rules.judge_quality(none).count() == 0
    assert language_id.identify_languages(none, language_id.language_dictionaries(texts(["x"]).selectExpr("*", "'en' as lang"))).count() == 0
