"""What looks like a credential, and the measurements that tell real ones from look-alikes. All are JVM expressions."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    greatest,
    lit,
    lower,
    regexp_replace,
)

CONTEXT_CHARS = 48

_PEM_LABEL_PATTERN = r"[A-Z ]{0,20}PRIVATE KEY-----"
PRIVATE_KEY_PATTERN = rf"-----BEGIN {_PEM_LABEL_PATTERN}(?:[A-Za-z0-9+/=\s\\]*+-----END {_PEM_LABEL_PATTERN}|[A-Za-z0-9+/=\r\n]*+)"
URL_PASSWORD_PATTERN = r"(?<=:)(?<=://[\w.%+-]{1,64}:)[^\s/@]{3,256}+(?=@)"
ASSIGNED_VALUE_PATTERN = r"""(?<=[=:] ?["']?)(?![/=])[^\s"'`,;]{5,}[^\s"'`,;.)]"""
LONG_TOKEN_PATTERN = r"[\w+/-]{20,}+(?:\.[\w-]{10,}+){0,2}(?:={1,2}(?![\w\"']))?"
# Deliberately generous: the classifier removes what these find too much.
CANDIDATE_PATTERN = rf"(?<![A-Za-z0-9])(?:{PRIVATE_KEY_PATTERN}|{URL_PASSWORD_PATTERN}|{ASSIGNED_VALUE_PATTERN}|{LONG_TOKEN_PATTERN})"

# How the tokens of well-known services start, as their own documentation states, and how JSON web tokens do.
ISSUER_PREFIXES = "AIza AKIA ASIA eyJ ghp_ gho_ ghs_ github_pat_ glpat- hf_ npm_ pypi- sk- sk_live_ xoxb- xoxp-".split()
# Words that name a credential, words that name harmless random strings, and words that mark an illustration.
CREDENTIAL_WORDS = "access_key api_key apikey auth bearer credential key passwd password pwd secret token".split()
HARMLESS_WORDS = "build checksum commit digest etag hash id integrity md5 revision sha1 sha256 uuid version".split()
SAMPLE_WORDS = "demo dummy example fake fixture mock placeholder sample test".split()
# Common words in identifiers and placeholders. Random strings rarely contain them.
DICTIONARY = """
    access account admin api app application auth base bean buffer builder cache change class client code config
    connection content context controller create data database default delete demo dev document dummy element enter env
    environ error event example factory fake false field file find format from function get handler hash header here
    hidden host http index input insert instance item json key length list load local login main manager max message
    method mock model module name new node none null number object options password path placeholder private project
    property provider public read redacted replace request required resource response result sample secret server
    service session set settings size source src status storage store stream string system test text time todo token
    true type undefined update url user util value view window with write your
""".split()


def extract_features(finding: Column, dictionary: Sequence[str]) -> dict[str, Column]:
    """Numbers that describe a struct of a ``value``, the text ``before`` and ``after`` it, and its file's ``path``."""
    value, before, after, path = (
        coalesce(finding[name], lit(""))
        for name in ("value", "before", "after", "path")
    )
    length = greatest(F.length(value), lit(1))

    def share(pattern: str, text: Column = value) -> Column:
        return 1 - F.length(regexp_replace(text, pattern, "")) / length

    def names(words: Sequence[str], text: Column, ending: str = "(?![a-z])") -> Column:
        spaced = lower(regexp_replace(text, "(?<=[a-z])(?=[A-Z])", " "))
        return spaced.rlike(
            rf"(?<!\p{{L}})(?:{_build_regex_alternation(words)})s?{ending}"
        )

    measures = {
        "length": length,
        "letter_digit_transitions": share("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        "case_transitions": share("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "symbol_transitions": share("[A-Za-z0-9](?=[^A-Za-z0-9])"),
        "repeats": share(r"(.)(?=\1)"),
        "digits": share("[0-9]"),
        "dictionary_coverage": share(
            _build_regex_alternation(dictionary), lower(value)
        ),
        "has_issuer_prefix": value.rlike(
            rf"\A(?:-----BEGIN|{_build_regex_alternation(ISSUER_PREFIXES)})"
        ),
        "is_code": value.rlike(r"\A[<$%{\[*]|\A[\w.]+[(\[]"),
        "path_is_sample": names([*SAMPLE_WORDS, "doc", "readme"], path),
        "named_credential": names(CREDENTIAL_WORDS, before, r"(?: is)?\W{1,5}\z")
        | before.rlike(r"://[^\s/:]+:\z"),
        "credential_word_before": names(CREDENTIAL_WORDS, before),
        "named_harmless": names(HARMLESS_WORDS, before, r"\W{1,5}\z"),
        "sample_word_nearby": names(
            SAMPLE_WORDS, concat_ws(" ", before, after), r"(?![a-z]|\.[a-z])"
        ),
    }
    return {name: measure.cast("double") for name, measure in measures.items()}


def _build_regex_alternation(words: Sequence[str]) -> str:
    return "|".join(map(re.escape, sorted(words, key=lambda word: (-len(word), word))))
