"""Default word lists for Russian-language posts about online retailers."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import SparkSession

from postlens.sources.wordlists import WordLists

# Emoji, slang, profanity and sarcasm markers, by lexicon kind.
LEXICON = {
    "emoji_pos": (
        "😀",
        "😃",
        "😄",
        "😁",
        "😆",
        "😊",
        "😍",
        "🥰",
        "😘",
        "💖",
        "👍",
        "🔥",
        "💯",
        "🎉",
        "🙂",
        "😉",
        "😌",
        "🤗",
        "😎",
        "🤩",
        "🥳",
        "😇",
        "😺",
        "💪",
        "👏",
        "🙌",
        "👌",
        "✨",
        "🌟",
        "⭐",
        "💥",
        "🎊",
        "🎈",
        "☺",
    ),
    "emoji_neg": (
        "😡",
        "😠",
        "😞",
        "😢",
        "😭",
        "👎",
        "💔",
        "😤",
        "🤬",
        "😕",
        "🙁",
        "😟",
        "😣",
        "😖",
        "😫",
        "😩",
        "😒",
        "🙄",
        "😬",
        "😓",
        "😔",
        "🤢",
        "🤮",
        "💢",
    ),
    "slang_pos": (
        "топ",
        "огонь",
        "имба",
        "кайф",
        "шик",
        "бомба",
        "круто",
        "класс",
        "супер",
        "пушка",
        "улет",
        "зачет",
        "зачёт",
        "норм",
        "нормас",
        "четко",
        "чётко",
        "кайфово",
        "топчик",
        "имбовый",
        "годно",
        "великолепно",
    ),
    "slang_neg": (
        "жесть",
        "капец",
        "пипец",
        "трэш",
        "мрак",
        "отстой",
        "фигня",
        "ужас",
        "ужасно",
        "кошмар",
        "бред",
        "дичь",
        "плохо",
        "так себе",
        "неоч",
        "развод",
        "обман",
        "лажа",
        "косяк",
        "глючит",
        "тормозит",
    ),
    "profanity": (
        "блин",
        "черт",
        "хрен",
        "дерьмо",
        "сука",
        "блять",
        "хер",
        "нахер",
        "мудила",
        "блядь",
        "мразь",
        "урод",
        "ёпт",
        "епт",
        "ёпта",
        "епта",
        "долбаный",
        "задолбал",
        "задолбали",
        "пиздец",
        "охренеть",
        "офигеть",
        "охренел",
        "мудак",
        "козел",
        "козёл",
        "тварь",
    ),
    "sarcasm": (
        "ну да",
        "очень смешно",
        "ясно",
        "ну конечно",
        "да-да",
        "как же",
        "очень надо",
        "гениально",
        "просто супер",
        "просто замечательно",
        "просто прекрасно",
        "логично",
    ),
}

# Maps each brand spelling to its display name.
BRAND_ALIASES = {
    "мвидео": "Mvideo",
    "mvideo": "Mvideo",
    "яндекс маркет": "Yandex Market",
    "yandex market": "Yandex Market",
    "эльдорадо": "Eldorado",
    "dns": "DNS",
    "днс": "DNS",
    "ozon": "OZON",
    "озон": "OZON",
    "wildberries": "Wildberries",
    "вайлдберрис": "Wildberries",
    "вб": "Wildberries",
    "aliexpress": "Aliexpress",
    "алиэкспресс": "Aliexpress",
}

# Keywords by topic.
TOPIC_KEYWORDS = {
    "TOPIC_CHATBOT": (
        "чат",
        "бот",
        "чатбот",
        "ассистент",
        "поддержка",
        "автоответ",
        "помощник",
        "хелпер",
        "чатик",
        "ботик",
        "оператор",
    ),
    "TOPIC_PERSONALIZATION": (
        "персонализация",
        "рекомендация",
        "подбор",
        "индивидуальный",
        "персональный",
        "кастомизация",
        "фильтр",
        "персонификация",
        "индивидуализация",
    ),
    "TOPIC_PRICING": (
        "цена",
        "стоимость",
        "скидка",
        "дорого",
        "дешево",
        "акция",
        "ценообразование",
        "прайс",
        "прейскурант",
        "рассчет",
        "дороговато",
        "дешман",
        "выгодно",
        "переплата",
        "кэшбэк",
    ),
    "TOPIC_SUGGESTIONS": (
        "совет",
        "предложение",
        "рекомендовать",
        "автоподстановка",
        "suggest",
        "саджест",
        "поиск",
        "подсказка",
        "автозаполнение",
    ),
    "TOPIC_DELIVERY_TIME": (
        "доставка",
        "курьер",
        "ждать",
        "долго",
        "быстро",
        "срок",
        "опоздание",
        "ожидание",
        "задержка",
        "промедление",
        "привезли",
    ),
}


def build_retail_word_lists(spark: SparkSession) -> WordLists:
    """The built-in lists with Spark's Russian stop words. The dictionary is empty: add one, or use an analyser."""
    terms_by_kind = LEXICON | {
        "stop_word": StopWordsRemover.loadDefaultStopWords("russian")
    }
    return WordLists.from_rows(
        spark,
        lexicon=[
            (kind, term) for kind, terms in terms_by_kind.items() for term in terms
        ],
        brand_aliases=BRAND_ALIASES.items(),
        topic_keywords=[
            (position, topic, keyword)
            for position, (topic, keywords) in enumerate(TOPIC_KEYWORDS.items(), 1)
            for keyword in keywords
        ],
    )
