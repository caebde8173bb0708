"""Which texts have a language, and what counts as their letters."""

from honeylake.llm import language


def test_only_letters_speak_for_a_language(spark):
    # Made-up texts; the second language has marks, dashes and signs of its own.
    known = spark.createDataFrame([("the cat and the dog", "en"), ("— “это” • кот и пёс — 5 € \U0001f600", "ru"),
                                   ("हिन्दी में लिखा", "hi")], "text string, lang string")
    texts = ["— 123 €", "“”", "•", "\U0001f600", "☀️ 7", "́", "the dog", "— the dog — €", "кот", "हिन्दी"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in language.identify_languages(docs, *language.learn_languages(known)).collect()}
    assert [found[i].lang_pred for i in range(len(texts))] == ["und"] * 6 + ["en", "en", "ru", "hi"]
    assert all(found[i].score == 0 and found[i].langs == {} for i in range(6))
    assert found[6].langs == found[7].langs
