"""Synthetic training data for the secret scanner, for teams that don't yet have labelled findings of their own.

Every value is generated here from a hash. None is, or is derived from, a real credential.
"""

import itertools
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    element_at,
    elt,
    initcap,
    inline,
    lit,
    pmod,
    repeat,
    reverse,
    sequence,
    split,
    struct,
    transform,
    translate,
    upper,
    xxhash64,
)

from tillroll.llm.secret_features import (
    CREDENTIAL_WORDS,
    DICTIONARY,
    HARMLESS_WORDS,
    ISSUER_PREFIXES,
    SAMPLE_WORDS,
)

HEX = "0123456789abcdef"
BASE32_ALPHABET = string.ascii_uppercase + "234567"
LETTERS_AND_DIGITS = string.ascii_letters + string.digits
SYLLABLES = list(
    map(
        "".join,
        itertools.product(["", *"bdhlmnrst", "ch", "th"], "aeiou", ["", *"nrs"]),
    )
)
ASSIGNMENTS = ["=", " = ", ": ", '="', ' = "', '": "', "='", " "]
PATHS = [
    "",
    "",
    "web",
    "forum",
    "src/client.py",
    "deploy/.env",
    "config/production.yml",
    "ci/release.sh",
]
SAMPLE_PATHS = [
    "tests/test_client.py",
    "docs/setup.md",
    "examples/login.js",
    "README.md",
    "fixtures/users.json",
]


def generate_training_findings(
    spark: SparkSession, rows_per_template: int = 200
) -> DataFrame:
    """Generate ``rows_per_template`` findings per secret and false-positive template, in the schema ``fit`` expects."""
    salts = itertools.count()

    def rand_int(low: int, high: int, *seed_cols: Column) -> Column:
        return (
            pmod(
                xxhash64("id", lit(next(salts)), *seed_cols), lit(high - low + 1)
            ).cast("int")
            + low
        )

    def choose_str(options: Sequence[str], *seed_cols: Column) -> Column:
        return element_at(
            split(lit("\t".join(options)), "\t"), rand_int(1, len(options), *seed_cols)
        )

    def choose_col(*options: Column) -> Column:
        return elt(rand_int(1, len(options)), *options)

    def rand_str(
        tokens: Sequence[str], min_tokens: int, max_tokens: int, separator: str = ""
    ) -> Column:
        positions = sequence(lit(1), rand_int(min_tokens, max_tokens))
        return array_join(
            transform(positions, lambda pos: choose_str(tokens, pos)), separator
        )

    def concat(*parts: str | Column) -> Column:
        return F.concat(
            *(lit(part) if isinstance(part, str) else part for part in parts)
        )

    fragments = spark.range(rows_per_template, numPartitions=1).withColumns(
        {
            "prose": concat(rand_str(SYLLABLES, 3, 7, " "), " "),
            "hex": rand_str(HEX, 16, 64),
            "random": choose_col(
                rand_str(HEX, 10, 48),
                rand_str(LETTERS_AND_DIGITS, 8, 48),
                rand_str(LETTERS_AND_DIGITS + "+/", 24, 88),
            ),
            "issued": concat(
                choose_str(ISSUER_PREFIXES), rand_str(LETTERS_AND_DIGITS, 20, 90)
            ),
            "key_id": concat(
                choose_str(["AKIA", "ASIA"]),
                choose_col(
                    rand_str(BASE32_ALPHABET, 16, 16),
                    rand_str(BASE32_ALPHABET[:26], 16, 16),
                ),
            ),
            "chosen": concat(
                initcap(rand_str(SYLLABLES, 2, 4)),
                rand_str(string.digits, 1, 4),
                choose_str(["", "", "!", "#"]),
            ),
            "words": rand_str(DICTIONARY, 2, 5, " "),
            "long_word": rand_str(SYLLABLES, 8, 14),
            "trailer": choose_str(["", "", "", "", "!!", "###", "&page=2"]),
            "credential": concat(
                choose_str(["", "", "db_", "app."]),
                choose_str(CREDENTIAL_WORDS),
                choose_str(ASSIGNMENTS),
            ),
            "path": choose_str(PATHS),
            "any_path": choose_str([*PATHS, *SAMPLE_PATHS]),
        }
    )
    prose, random_value, words, path, any_path = map(
        col, ["prose", "random", "words", "path", "any_path"]
    )
    credential_context = concat(
        prose, choose_col(col("credential"), upper("credential"))
    )
    harmless_context = concat(
        prose, choose_str(HARMLESS_WORDS), choose_str(ASSIGNMENTS)
    )
    config_context = concat(prose, rand_str(SYLLABLES, 2, 3), choose_str(ASSIGNMENTS))
    any_context = choose_col(
        prose, prose, credential_context, config_context, harmless_context
    )
    snake_case = translate(words, " ", "_")
    camel_case = translate(initcap(words), " ", "")
    identifier = choose_col(
        snake_case,
        upper(snake_case),
        camel_case,
        *(translate(words, " ", sep) for sep in "-./"),
    )
    plain_word = choose_col(
        rand_str(SYLLABLES, 3, 6),
        col("long_word"),
        initcap("long_word"),
        upper("long_word"),
    )
    pem_key = concat(
        "-----BEGIN PRIVATE KEY-----\n",
        repeat(random_value, 20),
        "\n-----END PRIVATE KEY-----",
    )
    secret_templates = [
        (credential_context, concat(random_value, col("trailer")), path),
        (credential_context, concat(col("hex"), col("trailer")), any_path),
        (credential_context, col("chosen"), path),
        (concat(prose, "Authorization: Bearer "), random_value, any_path),
        (
            concat(prose, "postgres://", rand_str(SYLLABLES, 2, 3), ":"),
            choose_col(random_value, col("chosen")),
            path,
        ),
        (any_context, col("issued"), any_path),
        (any_context, col("key_id"), any_path),
        (
            concat(prose, choose_str(SAMPLE_WORDS), " ", prose),
            choose_col(col("issued"), col("key_id")),
            any_path,
        ),
        (any_context, pem_key, any_path),
    ]
    false_positive_templates = [
        (
            any_context,
            concat(identifier, choose_str(["", "", "", "2", "_v1", "123"])),
            any_path,
        ),
        (
            credential_context,
            choose_col(
                concat("${", upper(snake_case), "}"),
                concat("<", snake_case, ">"),
                concat(snake_case, "("),
            ),
            path,
        ),
        (
            any_context,
            concat(
                choose_str(["", *ISSUER_PREFIXES]),
                repeat(choose_str("xX*0"), rand_int(16, 36)),
            ),
            any_path,
        ),
        (any_context, concat(choose_str(ISSUER_PREFIXES), identifier), any_path),
        (harmless_context, choose_col(col("hex"), random_value), any_path),
        (
            choose_col(prose, config_context),
            choose_col(col("hex"), random_value),
            any_path,
        ),
        (
            choose_col(prose, config_context),
            concat(plain_word, col("trailer")),
            any_path,
        ),
        (
            choose_col(prose, config_context, harmless_context),
            rand_str([f"{n}{sep}" for n in range(40) for sep in ".-:"], 3, 8),
            any_path,
        ),
        (credential_context, col("chosen"), choose_str(SAMPLE_PATHS)),
        (
            concat(choose_str(SAMPLE_WORDS), " ", col("credential")),
            col("chosen"),
            any_path,
        ),
    ]
    findings = [
        struct(
            value.alias("value"),
            before.alias("before"),
            file_path.alias("path"),
            lit(is_secret).alias("is_secret"),
        )
        for is_secret, templates in (
            (True, secret_templates),
            (False, false_positive_templates),
        )
        for before, value, file_path in templates
    ]
    return fragments.select(
        inline(array(*findings)), concat(" ", reverse(prose)).alias("after")
    )
