"""Parameters, schemas and word lists of the screening job."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import types as T

# English stop words of the screening job, in their customary order. Forms with an
# apostrophe are left out: the tokenizer splits on apostrophes, so they never
# equal a token. 'cannot', 'could', 'ought' and 'would' are deliberately absent.
ENGLISH_STOP_WORDS = tuple(
    """
    i me my myself we our ours ourselves you your yours yourself yourselves he him
    his himself she her hers herself it its itself they them their theirs themselves
    what which who whom this that these those am is are was were be been being have
    has had having do does did doing a an the and but if or because as until while
    of at by for with about against between into through during before after above
    below to from up down in out on off over under again further then once here
    there when where why how all any both each few more most other some such no nor
    not only own same so than too very s t can will just don should now d ll m o re
    ve y ain aren couldn didn doesn hadn hasn haven isn ma mightn mustn needn shan
    shouldn wasn weren won wouldn
    """.split()
)

# URL and markup fragments that are noise in forum text.
MARKUP_STOP_WORDS = ("https", "com", "www", "reddit", "amp", "gt", "http")

# Small numbers, "0" to "50", written without leading zeros.
NUMBER_STOP_WORDS = tuple(str(n) for n in range(51))

DEFAULT_STOP_WORDS = ENGLISH_STOP_WORDS + MARKUP_STOP_WORDS + NUMBER_STOP_WORDS

# Default topic keywords: trading vocabulary.
DEFAULT_KEYWORDS = (
    "stock", "stocks", "market", "wallstreetbets", "share", "trading",
    "trade", "dividend", "gold", "hedge", "hedged",
)

# A token is a maximal run of ASCII letters and digits in lower-cased text.
TOKEN_PATTERN = "[a-z0-9]+"

CHAT_COLUMNS = ("domain", "author", "title", "selftext", "created_utc")
DELETED_AUTHOR = "[deleted]"

MAIL_COLUMNS = ("message_id", "sender", "subject", "created_utc", "body")
DEFAULT_RECIPIENT = "review@example.com"
WRAP_WIDTH = 100

CHAT_SCHEMA = T.StructType(
    [
        T.StructField("domain", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("selftext", T.StringType()),
        T.StructField("created_utc", T.LongType()),
    ]
)

EMAIL_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("sender", T.StringType()),
        T.StructField("subject", T.StringType()),
        T.StructField("created_utc", T.LongType()),
        T.StructField("body", T.StringType()),
    ]
)


@dataclass(frozen=True)
class ScreenParams:
    """Everything that parameterizes one screening run.

    pick: "longest" keeps each sender's longest qualifying post, "shortest" the
    shortest one. ties: "all" keeps every post tied for the pick, "first" keeps
    one post per sender chosen by a fixed order. k caps the result; None keeps
    every row.
    """

    keywords: tuple[str, ...] = DEFAULT_KEYWORDS
    stop_words: tuple[str, ...] = DEFAULT_STOP_WORDS
    min_words: int = 50
    pick: str = "longest"
    ties: str = "all"
    k: int | None = 1000
    token_pattern: str = TOKEN_PATTERN

    def __post_init__(self):
        if self.pick not in ("longest", "shortest"):
            raise ValueError(f"pick must be 'longest' or 'shortest', not {self.pick!r}")
        if self.ties not in ("all", "first"):
            raise ValueError(f"ties must be 'all' or 'first', not {self.ties!r}")
        if self.k is not None and self.k < 0:
            raise ValueError("k must be None or non-negative")

    def with_(self, **changes) -> "ScreenParams":
        return replace(self, **changes)
