"""Synthetic labelled findings to bootstrap a secret scanner when no reviewed findings are available yet.

Every value is randomly generated. None is, or is derived from, a real credential.
"""

import base64
import random
import string
import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# API key prefixes used by common services.
_KEY_PREFIXES = (
    "",
    "",
    "",
    "sk-",
    "sk_live_",
    "ghp_",
    "glpat-",
    "xoxb-",
    "AIza",
    "hf_",
    "npm_",
    "SG.",
    "key-",
)
# Keywords that typically precede credentials and non-secret values.
_PASSWORD_NAMES = ("password", "passwd", "pwd", "pass", "passphrase", "secret")
_SECRET_NAMES = (
    *_PASSWORD_NAMES,
    "client_secret",
    "secret_key",
    "token",
    "auth",
    "api_key",
    "apikey",
    "access_key",
    "private_key",
    "credential",
    "Authorization: Bearer",
    "X-Api-Key",
)
_HARMLESS_NAMES = (
    "id",
    "request_id",
    "uuid",
    "commit",
    "build",
    "version",
    "file",
    "path",
    "class",
    "order",
    "model",
    "date",
    "sku",
    "ticket",
    "see",
    "name",
    "isbn",
    "module",
    "ref",
)
_WORDS = (
    "account archive backup buffer cache client config control daily data default document event example export "
    "factory final group handler image index input item list local manager message network object output page "
    "parser print project public reader record release report request result sample server service source stream "
    "summer system table test update user value winter worker writer"
).split()
_FILLERS = "the of and to in is for with that on as at it de la que el en und der die les é ü".split()
_FILLER_TOKENS = [*_FILLERS, *string.ascii_lowercase]
_PLACEHOLDERS = (
    "YOUR_{0}_KEY_HERE",
    "INSERT-{0}-TOKEN-123",
    "XXXXXXXXXXXX0000",
    "settings.{0}_KEY",
    "REPLACE_ME_{0}",
)
_ALPHANUMERIC = string.ascii_letters + string.digits
_HEX = "0123456789abcdef"
_SYMBOLS, _RESPELLED = "!@#$%^&*?~", str.maketrans("aeio", "@310")


def generate_synthetic_findings(
    spark: SparkSession, size: int = 12_000, seed: int = 0
) -> DataFrame:
    """Generate synthetic secrets and hard negatives with columns ``before``, ``value``, ``after`` and ``is_secret``."""
    generator = _ExampleGenerator(seed)
    rows = [generator.finding(is_secret=i % 2 == 0) for i in range(size)]
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), ["before", "value", "after", "is_secret"])
    )


class _ExampleGenerator(random.Random):
    def finding(self, is_secret: bool) -> tuple[str, str, str, bool]:
        if self.random() < 0.25:
            return self.chosen_password() if is_secret else self.mention()
        generators: list[tuple[Callable[[], str], tuple[str, ...], float]] = (
            [
                (self.key, _SECRET_NAMES, 0.5),
                (self.key, _SECRET_NAMES, 0.5),
                (self.password, _SECRET_NAMES, 1),
            ]
            if is_secret
            else [
                *[(self.lookalike, _HARMLESS_NAMES, 0.4)] * 4,
                (self.placeholder, _SECRET_NAMES, 0.9),
            ]
        )
        generate, names, prefix_probability = self.choice(generators)
        prefix = ""
        quote = self.choice(["", "", '"', "'"])
        if self.random() < prefix_probability:
            prefix = self.choice([str, str, str.upper])(
                self.choice(names)
            ) + self.choice(["=", " = ", ": ", " ", " is "])
        return (
            self.prose() + prefix + quote,
            generate(),
            quote + self.choice(" \n,;.!") + self.prose(),
            is_secret,
        )

    def chosen_password(self) -> tuple[str, str, str, bool]:
        """Generate a positive example resembling a user-chosen password, e.g. a passphrase or a word with symbols."""
        quote = self.choice(["", '"', "'"])
        words = [self.word() for _ in range(self.randint(3, 5))]
        suffix = self.run(_SYMBOLS, 1, 2) + self.run(
            self.choice([string.digits, _ALPHANUMERIC]), 1, 5
        )
        value = self.choice(
            [
                self.choice(["", "", "-", " " if quote else ""]).join(words),
                "".join(self.choices(_WORDS, k=3)),
                words[0].title().translate(_RESPELLED) + suffix,
                words[0] + self.run(string.digits, 1, 4),
                self.run(_ALPHANUMERIC + _SYMBOLS * 2, 6, 20),
            ]
        )
        name = self.choice([str, str, str.upper])(self.choice(_PASSWORD_NAMES))
        before = self.prose() + name + self.choice(["=", " = ", ": "]) + quote
        return (
            before,
            value,
            quote + self.choice(["", " " + self.prose(), "\n" + self.prose()]),
            True,
        )

    def mention(self) -> tuple[str, str, str, bool]:
        """Generate a negative example in which an ordinary word follows a credential keyword in a sentence."""
        name = self.choice(
            [
                *_SECRET_NAMES,
                "key",
                "keys",
                "tokens",
                self.word() + "key",
                self.word() + "pass",
            ]
        )
        word = self.choice([str, str, str.title])(
            self.choice([self.word(), self.word(), self.choice(_FILLERS)])
        )
        before = self.prose() + name + self.choice([" ", " ", " is "])
        return (
            before,
            word + self.choice(["", "", "", ",", "."]),
            self.choice(["", *[" " + self.prose()] * 3]),
            False,
        )

    def word(self) -> str:
        return self.choice(
            [
                self.choice(_WORDS),
                "".join(self.choices(_FILLER_TOKENS, k=self.randint(2, 6))),
            ]
        )

    def key(self) -> str:
        blob = base64.b64encode(self.randbytes(self.randint(15, 60))).decode()
        return self.choice(
            [
                self.choice(_KEY_PREFIXES) + self.run(_ALPHANUMERIC, 18, 48),
                self.choice(_KEY_PREFIXES) + self.run(_ALPHANUMERIC + "-_", 20, 64),
                blob,
                f"eyJ{self.run(_ALPHANUMERIC, 16, 30)}.eyJ{self.run(_ALPHANUMERIC, 20, 50)}.{blob.rstrip('=')}",
                self.run(string.ascii_uppercase + "234567", 20, 32),
            ]
        )

    def password(self) -> str:
        """Generate a value that is identifiable as a secret only from its context."""
        memorable = (
            self.choice(_WORDS).title()
            + self.run(string.digits, 2, 4)
            + self.run(string.ascii_letters, 1, 3)
        )
        lower_case = self.run(string.ascii_lowercase + string.digits, 10, 30)
        return self.choice(
            [
                self.run(_ALPHANUMERIC, 8, 16),
                self.run(_HEX, 16, 40),
                memorable,
                lower_case,
            ]
        )

    def lookalike(self) -> str:
        words = self.choices(_WORDS, k=self.randint(2, 5))
        number = self.run(string.digits, 1, 4)
        date = f"20{self.randint(10, 29)}-{self.randint(1, 12):02}-{self.randint(1, 28):02}"
        return self.choice(
            [
                str(uuid.UUID(bytes=self.randbytes(16), version=4)),
                self.run(_HEX, 8, 24),
                self.run(string.digits, 8, 24),
                self.choice(".-/").join(
                    self.run(string.digits, 1, 5) for _ in range(self.randint(3, 5))
                ),
                words[0]
                + "".join(map(str.title, words[1:]))
                + self.choice(["", number]),
                "".join(map(str.title, words)),
                words[0][0].upper() + "".join(words).title(),
                "".join(words) + self.choice(["", ".", "_"]) + number,
                "_".join([*words, number]).upper(),
                f"{'-'.join(words)}-{self.choice([number, date, f'{number}.{self.randint(0, 20)}.tar.gz'])}",
                f"/{'/'.join(words[1:])}/v{number}/{words[0].title()}.{self.choice(['html', 'java', 'json'])}",
                f"{words[0]}{number}.{words[1]}.{self.choice(['com', 'org', 'net'])}",
                f"//www.{words[0]}.com/{number}/{'-'.join(words)}",
                f"{date}T{self.run(string.digits, 6, 6)}Z",
            ]
        )

    def placeholder(self) -> str:
        words = self.choices(_WORDS, k=3)
        formatted = self.choice(_PLACEHOLDERS).format(words[0].upper())
        return self.choice(
            [
                formatted,
                "get" + "".join(map(str.title, words)),
                f"{words[0]}.{words[1]}{words[2].title()}",
            ]
        )

    def prose(self) -> str:
        """Generate context text. Pseudowords keep the model from treating unknown words as a signal."""
        pseudowords = [
            "".join(self.choices(_FILLER_TOKENS, k=self.randint(2, 5)))
            for _ in range(4)
        ]
        words = self.choices(
            [*self.choices(_FILLERS * 2 + _WORDS, k=6), *pseudowords],
            k=self.randint(0, 8),
        )
        separators = [" "] * 6 + [", ", ". ", ".\n"]
        return "".join(
            self.choice([word, word, word.title()]) + self.choice(separators)
            for word in words
        )

    def run(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(self.choices(alphabet, k=self.randint(min_length, max_length)))
