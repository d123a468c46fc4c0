"""The text rules, on posts that are made up for the test and whose outcomes were worked out by hand."""

from dataclasses import replace

import pytest
from pyspark.errors import SparkRuntimeException

from postlens.language import Language
from postlens.operators.analysis import analyze
from postlens.operators.partitioning import MAX_BROADCAST_BYTES_CONF
from postlens.operators.tokens import negated_by_parse, token_table
from postlens.session import temporary_settings
from postlens.sources.tables import SCHEMAS, literal_table
from postlens.sources.wordlists import WordLists
from tests.support import rows, make_text_posts

# Each case is (text, terms, tags, topics). Tags and topics omit their TAG_ and TOPIC_ prefixes.
CASES = [
    (
        "Доставка супер!! 🔥",
        "доставка супер",
        "EMO_POS EXCLAM_STRONG SLANG_POS",
        "DELIVERY_TIME",
    ),
    (
        "Ужас, курьер опоздал 😡",
        "ужас курьер опоздать",
        "EMO_NEG SLANG_NEG",
        "DELIVERY_TIME",
    ),
    ("Ну да, гениально!", "гениально", "SARCASM", ""),
    ("Где скидки?? ахаха", "скидка ахаха", "QUESTION_STRONG LAUGHTER", "PRICING"),
    (
        "Озон и ВБ топ топ",
        "топ топ",
        "BRAND_OZON BRAND_Wildberries SLANG_POS SLANG_POS",
        "",
    ),
    ("ozon Яндекс Маркет на озоне", "яндекс маркет озон", "", ""),
    ("Кааайф", "кайф", "ELONGATED SLANG_POS", ""),
    ("классс дааа", "клас да", "ELONGATED ELONGATED", ""),
    ("Не рекомендую", "NEG_рекомендовать", "", ""),
    ("Рекомендую поиск", "рекомендовать поиск", "", "SUGGESTIONS"),
    ("не круто", "NEG_круто", "", ""),
    ("#доставка чат-бот", "доставка чат бот", "HASHTAG", "CHATBOT DELIVERY_TIME"),
    ("цены https://пример.example/бот#чат", "цена", "", "PRICING"),
    ("блин отстой", "блин отстой", "PROFANITY SLANG_NEG", ""),
    (":) ❤️ :(", "", "", ""),
    ("👍👎", "", "EMO_POS EMO_NEG", ""),
    ("так себе, тормозит, привезли", "тормозить привезти", "", ""),
    ("хихи ха-ха", "хихи", "", ""),
    ("Неясно!", "неясно", "SARCASM", ""),
    ("ну конечно", "конечно", "", ""),
    ("Рекомендации и фильтр", "рекомендация фильтр", "", "PERSONALIZATION"),
    ("Great price 100%", "", "", ""),
    (None, "", "", ""),
    ("ботwww.example\u00a0цены http", "бот цена", "", "CHATBOT PRICING"),
    ("http://example/хаха!!", "", "EXCLAM_STRONG LAUGHTER", ""),
    ("ххд", "ххд", "LAUGHTER", ""),
    ("5ххд z_ххд 𝒜ххд уххх", "ххд ххд ххд ух", "ELONGATED", ""),
    ("ухиии", "ухи", "LAUGHTER ELONGATED", ""),
    (
        "неее круто не # круто не",
        "не круто круто",
        "ELONGATED SLANG_POS HASHTAG SLANG_POS",
        "",
    ),
    ("за\u0301мок", "мок", "", ""),
    ("о" * 50_000 + "й", "ой", "ELONGATED", ""),
]


def collect_analysis_results(spark, lists) -> list[tuple]:
    analysed = analyze(make_text_posts(spark, *(case[0] for case in CASES)), lists)
    return [
        tuple(row)
        for row in analysed.orderBy("post_id")
        .select("processed_text", "tags", "topics")
        .collect()
    ]


@pytest.fixture(scope="module")
def results(spark, lists):
    return collect_analysis_results(spark, lists)


@pytest.mark.parametrize("number", range(len(CASES)))
def test_extracts_terms_tags_and_topics(results, number):
    _, terms, tags, topics = CASES[number]

    assert results[number] == (
        terms,
        [f"TAG_{tag}" for tag in tags.split()],
        [f"TOPIC_{t}" for t in topics.split()],
    )


def test_results_match_when_word_lists_are_too_large_to_inline_or_broadcast(
    spark, lists, results
):
    with temporary_settings(
        spark,
        {"spark.sql.autoBroadcastJoinThreshold": "-1", MAX_BROADCAST_BYTES_CONF: "-1"},
    ):
        assert (
            collect_analysis_results(spark, replace(lists, max_inline_entries=0))
            == results
        )


def test_long_post_is_not_truncated(spark, lists):
    (post,) = analyze(
        make_text_posts(spark, "слово " * 30_000 + "не круто курьер"), lists
    ).collect()

    assert post.processed_text == "слово " * 30_000 + "NEG_круто курьер"
    assert (post.topic_delivery_time, post.topic_pricing, post.topics_str) == (
        1,
        0,
        "TOPIC_DELIVERY_TIME",
    )


def test_preserves_extra_columns_regardless_of_name(spark, lists):
    schema = (
        "post_id bigint, combined_text string, word int, `a.b` string, items array<int>"
    )

    analysed = analyze(literal_table(spark, schema, [(1, "цены", 7, "x", [1])]), lists)

    assert rows(analysed, "word", "`a.b`", "items", "processed_text") == [
        (7, "x", [1], "цена")
    ]


def test_duplicate_post_id_raises_instead_of_merging_posts(spark, lists):
    posts = literal_table(
        spark, "post_id bigint, combined_text string", [(1, "бот"), (1, "чат")]
    )

    with pytest.raises(SparkRuntimeException, match="post_id 1 is not unique"):
        analyze(posts, lists).collect()


def test_lexicon_entries_are_matched_literally(spark):
    lexicon = [
        ("sarcasm", "a.c"),
        ("sarcasm", "\\E("),
        ("emoji_pos", "^"),
        ("emoji_pos", "]"),
        ("emoji_neg", ":("),
    ]

    analysed = analyze(
        make_text_posts(spark, "abc! :(", "a.c!", "]"),
        WordLists.from_rows(spark, lexicon=lexicon),
    )

    assert rows(analysed, "post_id", "tags_str") == [
        (0, ""),
        (1, "TAG_SARCASM"),
        (2, "TAG_EMO_POS"),
    ]


def test_supports_custom_language(spark):
    english = WordLists.from_rows(
        spark, Language("a-z", ("not",)), lemmas=[("liked", "like")]
    )

    assert rows(
        analyze(make_text_posts(spark, "Not liked, sooo slow, цены"), english),
        "processed_text",
    ) == [("not NEG_like so slow",)]


def test_rejects_invalid_word_lists(spark):
    with pytest.raises(ValueError, match="more than once"):
        WordLists.from_rows(
            spark, lemmas=[("стали", "сталь"), ("стали", "стать")]
        ).validate()
    with pytest.raises(ValueError, match="must look like"):
        analyze(
            make_text_posts(spark, ""),
            WordLists.from_rows(spark, topic_keywords=[(1, "prices", "цена")]),
        )


def test_token_positions_are_contiguous(spark):
    tokens = token_table(make_text_posts(spark, "Не  ё#ж, 12 abc не НЕТ", "..."))

    assert rows(tokens, "pos", "word", "negated") == [
        (0, "не", False),
        (1, "ё", True),
        (2, "#", False),
        (3, "ж", False),
        (4, "не", False),
        (5, "нет", True),
    ]


def test_dependency_parse_overrides_word_order_negation_even_when_empty(spark, lists):
    parses = literal_table(
        spark, SCHEMAS["post_parses"], [(0, [3, 3, 3, 3]), (1, []), (9, [0])]
    )

    analysed = analyze(
        make_text_posts(spark, *["никогда такого не видел"] * 3), lists, parses
    )

    assert rows(analysed, "post_id", "parsed", "processed_text") == [
        (0, True, "такого NEG_видел"),
        (1, True, "такого видел"),
        (2, False, "NEG_такого NEG_видел"),
    ]


def test_negation_ignores_invalid_head_indices(spark):
    trees = [[3, 0, 3, 3], [0], [1, 1, None], [-1, 0, 4, 0]]
    parses = literal_table(spark, SCHEMAS["post_parses"], enumerate(trees))

    negated = negated_by_parse(make_text_posts(spark, *["не # ни видел"] * 4), parses)

    assert rows(negated) == [(0, 3, "видел", 2), (1, 0, "не", 1)]
