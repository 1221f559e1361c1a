"""Text cleaning, validation and tokenization."""

from crawlweave.functions import sql

WHITESPACE = r"\p{IsWhite_Space}"

# Matches any run of whitespace except a single space, which needs no replacement.
_IRREGULAR_SPACE_PATTERN = f"{WHITESPACE}(?:{WHITESPACE}++|(?<! ))"
_TRIM_PATTERN = rf"^{WHITESPACE}++|(?<!{WHITESPACE}){WHITESPACE}++\z"
# Matches everything except letters, numbers, spaces and the punctuation allowed in cleaned text.
_DISALLOWED_CHARS_PATTERN = r"""[^\p{L}\p{N} _.!?,;:\-()\[\]{}"'@#]+"""


def matches_fully(text: str, pattern: str) -> str:
    """Check whether the entire text matches the pattern."""
    anchored_pattern = rf"^(?:{pattern})\z"
    return f"{text} RLIKE {sql.literal(anchored_pattern)}"


def is_filled(text: str) -> str:
    """Check whether the text is non-empty. Null input yields false."""
    return f"coalesce({text} <> '', false)"


def has_content(text: str) -> str:
    """Check whether the text contains a non-whitespace character."""
    return f"{text} RLIKE {sql.literal(f'[^{WHITESPACE}]')}"


def has_letter(text: str) -> str:
    return rf"coalesce({text} RLIKE '\\p{{L}}', false)"


def is_web_url(text: str) -> str:
    return f"(startswith({text}, 'http://') OR startswith({text}, 'https://'))"


def is_email(text: str) -> str:
    return f"(contains({text}, '@') AND contains({text}, '.'))"


def or_empty(text: str) -> str:
    return f"coalesce({text}, '')"


def or_unknown(text: str) -> str:
    return f"coalesce({text}, 'unknown')"


def first_non_empty(*texts: str) -> str:
    """Return the first non-empty string, or '' if there is none."""
    return sql.case_when(((f"{text} <> ''", text) for text in texts), "''")


def strip(text: str) -> str:
    """Remove leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, {sql.literal(_TRIM_PATTERN)}, '')"


def remove_extra_whitespace(text: str) -> str:
    """Trim the text and collapse each run of whitespace to a single space. Null becomes ''."""
    return f"trim(regexp_replace({or_empty(text)}, {sql.literal(_IRREGULAR_SPACE_PATTERN)}, ' '))"


def clean_text(text: str) -> str:
    """Normalize whitespace, then remove emoji and other symbols, which may leave consecutive spaces."""
    return f"regexp_replace({remove_extra_whitespace(text)}, {sql.literal(_DISALLOWED_CHARS_PATTERN)}, '')"


def truncate(text: str, limit: int) -> str:
    """Truncate text longer than ``limit`` to that length, then append '...'."""
    return f"if(length({text}) > {limit}, concat(substring({text}, 1, {limit}), '...'), {text})"


def digits_only(text: str) -> str:
    return f"regexp_replace({or_empty(text)}, '[^0-9]+', '')"


def count_words(text: str) -> str:
    """Count whitespace-delimited words."""
    return f"regexp_count({or_empty(text)}, {sql.literal(f'[^{WHITESPACE}]+')})"


def tokens(text: str) -> str:
    """Tokenize the text into lowercase runs of letters."""
    return rf"regexp_extract_all(lower({or_empty(text)}), '\\p{{L}}+', 0)"


def clause_tokens(text: str) -> str:
    """Tokenize like ``tokens``, but also emit clause-ending punctuation and expand "n't" to "not"."""
    expanded_text = (
        f"""regexp_replace(lower({or_empty(text)}), {sql.literal("n['’]t")}, ' not')"""
    )
    return rf"regexp_extract_all({expanded_text}, '\\p{{L}}+|[.,;:!?]', 0)"


def letter_trigrams(text: str) -> str:
    """Extract overlapping character trigrams from the lowercased words, with a space at each word boundary."""
    padded_text = (
        rf"regexp_replace(concat(' ', lower({or_empty(text)}), ' '), '\\P{{L}}+', ' ')"
    )
    return f"regexp_extract_all({padded_text}, '(?=(...)).', 1)"
