"""Column expressions for comment text.

All rules are built from Spark's own regular-expression and array functions,
so they run inside whole-stage code generation with no Python per row.

Character classes are written so that the JVM matches what the crawler's
Python rules match:

* white space = Python's `str.isspace()` set: ``[\\t-\\r\\x1c-\\x20\\x85\\p{Z}]``
  (Java's ``\\s`` and Spark's ``trim`` only know ASCII white space);
* word character = Unicode letter, digit or underscore ``[\\p{L}\\p{N}_]``
  (Java's ``\\w`` is ASCII-only).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

WS = r"[\t-\r\x1c-\x20\x85\p{Z}]"
WORD = r"[\p{L}\p{N}_]"

# Link rule of the cleaner.  The class range `$-_` spans `$` .. `_` and so
# also covers capitals, digits, `%`, `<`, `>`, `/`, `?`, `=` and the backslash;
# space, `#` and `~` end a link.  One class, and not a group of alternatives:
# the JVM matches a repeated group by recursion, which a long link overflows.
URL_PATTERN = r"https?://[!$-_a-z]+"
MENTION_PATTERN = "@" + WORD + "+"
HASHTAG_PATTERN = "#" + WORD + "+"
EMOJI_PATTERN = r"[^\p{L}\p{N}_\t-\r\x1c-\x20\x85\p{Z}.,!?;:()\-]"

# Lower-case Vietnamese letters with diacritics; more than two of them in a
# text mark it as Vietnamese.
VIETNAMESE_LETTERS = "àáạảãâầấậẩẫăằắặẳẵèéẹẻẽêềếệểễìíịỉĩòóọỏõôồốộổỗơờớợởỡùúụủũưừứựửữỳýỵỷỹđ"

# Common Vietnamese words; any of them occurring as a substring of the
# lower-cased text marks it as Vietnamese (substring, not whole word: "cho"
# inside "school" counts).
VIETNAMESE_MARKER_WORDS = (
    "và", "của", "với", "từ", "trong", "trên", "dưới", "về", "cho", "để",
    "khi", "nếu", "nhưng", "hoặc", "là", "có", "được", "sẽ", "đã", "đang",
)

# Stop words removed from the lower-cased cleaned text, per detected language.
STOP_WORDS = {
    "en": (
        "the", "a", "an", "and", "or", "but", "in", "on", "at", "to", "for", "of", "with", "by",
        "is", "are", "was", "were", "be", "been", "have", "has", "had", "do", "does", "did",
        "will", "would", "could", "should", "may", "might", "can", "this", "that", "these",
        "those", "i", "you", "he", "she", "it", "we", "they", "me", "him", "her", "us", "them",
    ),
    "vi": (
        "và", "của", "với", "từ", "trong", "trên", "dưới", "về", "cho", "để", "khi", "nếu",
        "nhưng", "hoặc", "là", "có", "được", "sẽ", "đã", "đang", "tôi", "bạn", "anh", "chị",
        "em", "chúng", "họ", "này", "đó", "kia", "đây", "đó",
    ),
}

# Film / music keyword and hashtag lists of the entertainment classifier.
FILM_KEYWORDS = ("movie", "film", "cinema", "actor", "actress", "director", "trailer", "box office", "oscar", "hollywood", "premiere")
FILM_HASHTAGS = ("#movie", "#film", "#cinema", "#movies", "#films", "#oscar")
MUSIC_KEYWORDS = ("song", "album", "music", "artist", "singer", "musician", "spotify", "billboard", "grammy", "single", "release", "track")
MUSIC_HASHTAGS = ("#music", "#song", "#album", "#spotify", "#billboard", "#grammy")


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


# The characters for which Python's `str.isspace()` is true (the same set as
# WS above), for trimming without a regular expression.
PY_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
    "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def strip_ws(col) -> Column:
    """Python `str.strip()`: remove Unicode white space at both ends."""
    return F.btrim(_c(col), F.lit(PY_WHITESPACE))


def is_blank(col) -> Column:
    """True for null, empty or white-space-only text."""
    c = _c(col)
    return c.isNull() | (strip_ws(c) == "")


def clean_text(col, urls: bool = True, mentions: bool = True, hashtags: bool = True, emojis: bool = False, spaces: bool = True) -> Column:
    """The comment cleaner: null/'' -> '', strip, drop links, then @mentions,
    then #hashtags, optionally non-word symbols, collapse white space, strip.
    The order matters: removing a link can expose a new mention."""
    t = strip_ws(F.coalesce(_c(col), F.lit("")))
    if urls:
        t = F.regexp_replace(t, URL_PATTERN, "")
    if mentions:
        t = F.regexp_replace(t, MENTION_PATTERN, "")
    if hashtags:
        t = F.regexp_replace(t, HASHTAG_PATTERN, "")
    if emojis:
        t = F.regexp_replace(t, EMOJI_PATTERN, "")
    if spaces:
        t = F.regexp_replace(t, WS + "+", " ")
    return strip_ws(t)


def _any_substring(text: Column, words) -> Column:
    return reduce(lambda a, b: a | b, [text.contains(w) for w in words])


def count_chars_in(col, letters: str) -> Column:
    """How many characters of the text belong to `letters` (a removal by
    `translate` and a length difference: no regular expression per char)."""
    c = _c(col)
    return F.length(c) - F.length(F.translate(c, letters, ""))


def count_chars_not_in(col, chars: str) -> Column:
    """How many characters of the text are outside `chars`."""
    return F.length(F.translate(_c(col), chars, ""))


def detect_language(clean_col, lower_col=None) -> Column:
    """'unknown' for '', 'vi' by letter count or marker words, else 'en'.
    `lower_col` may name an already lower-cased copy of the text."""
    t = _c(clean_col)
    low = F.lower(t) if lower_col is None else _c(lower_col)
    vi_letters = count_chars_in(low, VIETNAMESE_LETTERS)
    return (
        F.when(t.isNull() | (t == ""), F.lit("unknown"))
        .when((vi_letters > 2) | _any_substring(low, VIETNAMESE_MARKER_WORDS), F.lit("vi"))
        .otherwise(F.lit("en"))
    )


def split_ws(col) -> Column:
    """Python `str.split()`: tokens between runs of Unicode white space.
    The text is stripped first, so the split yields no empty token (an
    empty text gives an empty array)."""
    t = strip_ws(_c(col))
    return F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(t, WS + "+"))


def word_count(col) -> Column:
    """Number of white-space separated tokens; null or '' gives 0."""
    return F.size(split_ws(F.coalesce(_c(col), F.lit("")))).cast("int")


def remove_stop_words(clean_col, language_col) -> Column:
    """Lower-case, split on white space, drop the language's stop words and
    join with single spaces; other languages pass through unchanged.

    `clean_col` must be white-space normalised (tokens separated by single
    spaces, none at the ends), as `clean_text` returns it; whole tokens are
    then removed with one anchored regular expression per language (each
    match takes the token and the space before it), which keeps the work in
    generated code instead of a per-token lambda."""
    t = _c(clean_col)
    lang = _c(language_col)
    low = F.lower(t)
    out = t
    for code, words in STOP_WORDS.items():
        alternatives = "|".join(dict.fromkeys(words))
        kept = F.ltrim(F.regexp_replace(low, f"(?:^| )(?:{alternatives})(?= |$)", ""))
        out = F.when(lang == code, kept).otherwise(out)
    return F.when(t.isNull() | (t == ""), F.lit("")).otherwise(out)


def hashtags(col) -> Column:
    """All '#word' matches, lower-cased, repeats and order kept; [] for null."""
    return F.transform(F.regexp_extract_all(F.coalesce(_c(col), F.lit("")), F.lit(HASHTAG_PATTERN), 0), F.lower)


def mentions(col) -> Column:
    """All '@word' matches, lower-cased, repeats and order kept; [] for null."""
    return F.transform(F.regexp_extract_all(F.coalesce(_c(col), F.lit("")), F.lit(MENTION_PATTERN), 0), F.lower)


def urls(col) -> Column:
    """All link matches of the cleaner's link rule, case kept; [] for null."""
    return F.regexp_extract_all(F.coalesce(_c(col), F.lit("")), F.lit(URL_PATTERN), 0)


def _score(text_lower: Column, tags: Column, keywords, tag_list) -> Column:
    kw = reduce(lambda a, b: a + b, [F.when(text_lower.contains(k), 1).otherwise(0) for k in keywords])
    ht = reduce(lambda a, b: a + b, [F.when(F.array_contains(tags, h), 1).otherwise(0) for h in tag_list])
    return (kw + ht).cast("int")


def film_score(text_col, tags_col=None) -> Column:
    t = F.lower(F.coalesce(_c(text_col), F.lit("")))
    tags = hashtags(text_col) if tags_col is None else _c(tags_col)
    return _score(t, tags, FILM_KEYWORDS, FILM_HASHTAGS)


def music_score(text_col, tags_col=None) -> Column:
    t = F.lower(F.coalesce(_c(text_col), F.lit("")))
    tags = hashtags(text_col) if tags_col is None else _c(tags_col)
    return _score(t, tags, MUSIC_KEYWORDS, MUSIC_HASHTAGS)


def category(film_col, music_col) -> Column:
    """'film' / 'music' for the strictly larger positive score, else null."""
    f, m = _c(film_col), _c(music_col)
    return F.when((f > m) & (f > 0), F.lit("film")).when(m > f, F.lit("music"))


def preset_match(text_col, preset: str) -> Column:
    """True when the lower-cased text contains any keyword of the preset."""
    words = {"film": FILM_KEYWORDS, "music": MUSIC_KEYWORDS}[preset]
    return _any_substring(F.lower(F.coalesce(_c(text_col), F.lit(""))), words)


ASCII_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def ascii_letter_ratio(col) -> Column:
    """ASCII letters / characters that are not white space; null when the
    text has no such character.  Both counts are length differences after
    removing a character set (no regular expression per character)."""
    c = F.coalesce(_c(col), F.lit(""))
    non_ws = count_chars_not_in(c, PY_WHITESPACE)
    letters = count_chars_in(c, ASCII_LETTERS)
    return F.when(non_ws > 0, letters / non_ws)


def letter_run_ratio(col) -> Column:
    """Variant that counts runs of ASCII letters (as the microblog
    filter's code does) instead of letters."""
    c = F.coalesce(_c(col), F.lit(""))
    non_ws = count_chars_not_in(c, PY_WHITESPACE)
    runs = F.regexp_count(c, F.lit("[a-zA-Z]+"))
    return F.when(non_ws > 0, runs / non_ws)


def first_non_empty(*cols) -> Column:
    """First argument that is neither null nor ''."""
    return F.coalesce(*[F.when(_c(c) != "", _c(c)) for c in cols])


def preview(col, n: int, always_dots: bool = True) -> Column:
    """First `n` code points of the text (null -> ''); '...' appended always,
    or only when the text was longer."""
    t = F.coalesce(_c(col), F.lit(""))
    head = F.substring(t, 1, n)
    if always_dots:
        return F.concat(head, F.lit("..."))
    return F.when(F.length(t) > n, F.concat(head, F.lit("..."))).otherwise(t)


def ascii_only(col) -> Column:
    return F.regexp_replace(_c(col), r"[^\x00-\x7F]", "")
