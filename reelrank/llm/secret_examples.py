"""Seed training data for secret detection, for a corpus with no labelled candidates yet.

Real secrets can't be shipped as training data. The seed set instead combines rule-confirmed findings from the corpus
with synthetic secrets and hard negatives inserted into corpus passages. All synthetic values are random and are not
valid credentials.
"""

from __future__ import annotations

import random
import re
import string
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.columns import sanitized_text
from reelrank.llm.secret_scan import FINDINGS_SCHEMA, find_candidates
from reelrank.operators.ordering import sample_by_hash
from reelrank.runtime import materialize, create_literal_df

_PASSAGE_CHARS = 160
_ALPHANUMERIC = string.ascii_letters + string.digits

# Prefixes and character sets of common API key and token formats.
_KEY_PREFIXES = (
    "",
    "",
    "",
    "ghp_",
    "glpat-",
    "sk_live_",
    "sk-",
    "xoxb-",
    "AIza",
    "npm_",
    "hf_",
    "SG.",
    "eyJ",
)
_KEY_ALPHABETS = (
    _ALPHANUMERIC,
    _ALPHANUMERIC + "+/",
    _ALPHANUMERIC + "_-",
    string.ascii_uppercase + string.digits,
    string.ascii_lowercase + string.digits,
)
# Config keys that may hold a secret, placeholder values, and a vocabulary for identifiers and paths.
_SETTING_NAMES = "password pass pwd passphrase db_pass secret client_secret token auth credentials key private_key".split()
_PLACEHOLDERS = "YOUR_KEY_HERE xxxxxxxxxx ******** <password> [REDACTED] [SECRET] undefined required example".split()
_PLAIN_WORDS = """
    about account admin api app archive article assets backup blog book build cache category change check client code
    config content customer data default description docs download error event example export file format function get
    github group handler help history home image index issue item job json library list local login manager manual media
    message model module network news object order overview package page people photo post product profile project
    public python query quick read record report request resource result route search section server service
    settings shop size source static string summer support system table test topic tutorial type update upload user
    value version video view wiki window work
""".split()


def build_seed_findings(
    documents: DataFrame, n_generated: int = 5_600, max_confirmed: int = 400
) -> DataFrame:
    """Return ``n_generated`` synthetic findings, half of them secrets, plus up to ``max_confirmed`` from the corpus.

    The result follows ``FINDINGS_SCHEMA``. Passages and confirmed findings are sampled by hash from all documents,
    so the output is deterministic. If the corpus is empty, passages are generated from ``_PLAIN_WORDS``.
    """
    start = (
        F.pmod(
            F.xxhash64("text"), F.greatest(F.length("text") - _PASSAGE_CHARS, F.lit(1))
        ).cast("int")
        + 1
    )
    passage = F.struct(
        "doc_id", F.substr("text", start, F.lit(_PASSAGE_CHARS)).alias("text")
    ).alias("passage")
    sample = sample_by_hash(
        documents.select("doc_id", sanitized_text()).select(passage),
        "passage",
        n_generated,
    )
    passages = [row.passage.text for row in sample.collect()]

    generated = []
    for i in range(n_generated):
        rng = random.Random(i)
        use_plain_words = not passages or rng.random() < 0.25
        passage = (
            " ".join(rng.choices(_PLAIN_WORDS, k=12))
            if use_plain_words
            else rng.choice(passages)
        )
        generated.append(_generate_example(rng, passage, is_secret=i % 2 == 0))
    generated = create_literal_df(documents.sparkSession, generated, FINDINGS_SCHEMA)

    confirmed = (
        find_candidates(documents)
        .where("is_secret")
        .select(F.struct(*generated.columns).alias("finding"))
    )
    confirmed = sample_by_hash(
        materialize(confirmed.distinct()), "finding", max_confirmed
    )
    return generated.union(confirmed.select("finding.*"))


def _generate_example(
    rng: random.Random, passage: str, is_secret: bool
) -> tuple[str, str, str, str, bool]:
    """Insert a synthetic candidate between two words of ``passage``. Context is sampled alike for both labels."""
    words = (
        rng.choice([re.findall(r"[a-z]{2,}", passage.lower()), None]) or _PLAIN_WORDS
    )
    kind = rng.choice(["opaque"] * 5 + ["setting"] * 4 + ["url"])
    quote = rng.choice(["", "", '"', "'"])
    assignment = rng.choice(["=", " = ", ": ", '": ']) + quote
    if kind == "opaque":
        prefix, suffix = rng.choice(
            [("", ""), (quote, quote), (rng.choice(words) + assignment, quote)]
        )
        value = _generate_key(rng) if is_secret else _generate_identifier(rng, words)
        prefix += "https:" * value.startswith("//")
    else:
        name = rng.choice([str.lower, str.upper])(rng.choice(_SETTING_NAMES))
        prefix, suffix = rng.choice(
            [(name + assignment, quote)] * 6 + [("Bearer ", ""), ("bearer ", "")]
        )
        if kind == "url":
            prefix = (
                f"{rng.choice(['https', 'postgres', 'redis'])}://{rng.choice(words)}:"
            )
            suffix = "@host/db"
        value = (
            rng.choice([_generate_key(rng), _generate_password(rng, words)])
            if is_secret
            else _generate_non_secret_value(rng, words)
        )

    tokens = passage.split(" ")
    insert_at = rng.randint(0, len(tokens))
    suffix += rng.choice(["", "", ".", ","])
    return (
        kind,
        " ".join([*tokens[:insert_at], prefix]),
        value,
        " ".join([suffix, *tokens[insert_at:]]),
        is_secret,
    )


def _generate_key(rng: random.Random) -> str:
    alphabet = rng.choice(_KEY_ALPHABETS)
    parts = [
        "".join(rng.choices(alphabet, k=rng.randint(20, 44)))
        for _ in range(rng.choice([1] * 7 + [2]))
    ]
    return (
        rng.choice(_KEY_PREFIXES)
        + rng.choice(".-").join(parts)
        + rng.choice(["", "", "", "=", "=="])
    )


def _generate_password(rng: random.Random, words: list[str]) -> str:
    if rng.random() < 0.6:
        return "".join(
            rng.choices(_ALPHANUMERIC + "0123456789!#$%&*", k=rng.randint(8, 18))
        )
    base_word = (
        rng.choice(words)
        .capitalize()
        .translate(str.maketrans(*rng.choice([("aeio", "4310"), ("", "")])))
    )
    return f"{base_word}{rng.randint(10, 9999)}{rng.choice('!#$%&*')}"


def _generate_non_secret_value(rng: random.Random, words: list[str]) -> str:
    """Generate a non-secret config value: a placeholder, a plain word, or code that looks up the value."""
    first, second = rng.choices(words, k=2)
    return rng.choice(
        [
            rng.choice(_PLACEHOLDERS),
            max(first, second, key=len) + rng.choice(["", ".", "s"]),
            (first + second).capitalize(),
            f"${{{first}_{second}}}".upper(),
            f"${first}_{second}".upper(),
            f"<{first}-{second}>",
            f"{first}.{second}",
            f"get_{first}({second})",
            f"os.environ[{first.upper()}]",
            f"{first}{second.capitalize()}",
            f"/{first}/{second}.pem",
        ]
    )


def _generate_identifier(rng: random.Random, words: list[str]) -> str:
    """Generate a long non-secret token, such as a path, URL, code identifier, timestamp or serial number."""
    parts = rng.choices(words, k=rng.randint(3, 6))
    number = rng.randint(1, 10 ** rng.randint(1, 6))
    date = f"{rng.randint(1990, 2030)}-{rng.randint(1, 12):02}-{rng.randint(1, 28):02}"
    camel_case = parts[0] + "".join(map(str.capitalize, parts[1:]))
    path = "/".join(rng.sample([*parts[1:], f"{parts[0]}{number % 100}"], len(parts)))
    host = f"//{rng.choice(['www.', '', f'{parts[1]}.'])}{parts[2]}.{rng.choice(['com', 'org', 'net', 'io'])}"
    return rng.choice(
        [
            f"/{'/'.join(parts)}{number}.{rng.choice(['txt', 'html', 'png', 'py'])}",
            f"{rng.choice(['', '/'])}{path}",
            f"{host}/{path}",
            f"{host}/{'-'.join(parts[1:])}/{number}",
            f"{rng.choice(['.', '-', '_', '']).join(parts)}{number}",
            f"{'_'.join(parts)}_{number}".upper(),
            camel_case + rng.choice(["", "", str(number), "V2"]),
            f"org.{parts[1]}.{camel_case.title()}{camel_case}",
            f"{parts[0]}-{parts[1]}-{number % 20}.{number % 7}.{number % 31}-x86_64.tar.gz",
            f"{parts[0]}_{date}T{number % 24:02}-{number % 60:02}-00Z",
            rng.choice(["-", ".", "/", ""]).join(
                f"{rng.randint(0, 9999):04}" for _ in range(rng.randint(5, 7))
            ),
            str(uuid.UUID(int=rng.getrandbits(128), version=4)),
        ]
    )
