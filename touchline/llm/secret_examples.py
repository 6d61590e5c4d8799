"""Synthetic labelled findings to bootstrap a secret model until reviewed findings are available.

Real credentials cannot be shipped as training data. This module generates random strings in common
credential formats, along with typical false positives, and surrounds them with dictionary words.
"""

from functools import partial
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from touchline.llm.secrets import CONTEXT_COLUMNS, PLACEHOLDER_WORDS, find_candidates
from touchline.llm.tables import settle
from touchline.operators.frames import create_small_df

# Common variable and parameter names for credentials and for non-secret values that resemble them.
KEY_NAMES = (
    "access_key_id access_token api_key apiKey auth_token client_secret key private_key secret "
    "secret_key secret_value token"
).split()
PASSWORD_NAMES = "db_pass db_password passphrase passwd password pwd".split()
NON_SECRET_NAMES = (
    "boundary checksum commit digest etag hash id integrity md5 nonce revision sha256 uuid"
).split()
NON_SECRET_URL_PARAMS = "cid fbclid gclid id list q ref si utm_content v".split()
# Format strings for a name-value assignment.
ASSIGNMENT_TEMPLATES = [
    '{} = "{}"',
    "{} = '{}'",
    "{}={}",
    "{}: {}",
    '"{}": "{}",',
    "export {}={}",
    "{} {}",
]

# Source paths: generic ones, config files, and files that hold checksums or documentation.
GENERIC_PATHS = ["", "forum/thread", "notes.txt", "src/main.py", "web"]
CONFIG_PATHS = [".env", "config/production.yml", "deploy/credentials.json"]
NON_SECRET_PATHS = [
    "docs/setup.md",
    "examples/demo.py",
    "package-lock.json",
    "tests/fixtures.py",
]

_HEX = digits + "abcdef"
_BASE62 = ascii_letters + digits


def generate_synthetic_findings(
    spark: SparkSession, dictionary: list[str], count: int = 9000, seed: int = 0
) -> DataFrame:
    """Return ``CONTEXT_COLUMNS`` and ``is_secret`` for candidates in ``count`` synthetic lines."""
    generator = _LineGenerator(
        seed, [*dictionary, *sorted(PLACEHOLDER_WORDS), *NON_SECRET_NAMES]
    )
    schema = {"text": "string", "source": "string", "secret": "string"}
    lines_df = create_small_df(spark, (generator.line() for _ in range(count)), schema)
    candidates_df = find_candidates(lines_df.withColumnRenamed("secret", "doc_id"))
    is_secret = col("doc_id").contains(col("value")).alias("is_secret")
    return settle(candidates_df.select(*CONTEXT_COLUMNS, is_secret), "findings")


class _LineGenerator:
    def __init__(self, seed: int, words: list[str]):
        self.random = Random(seed)
        self.words = words

    def line(self) -> tuple[str, str, str]:
        """Generate a ``(text, path, secret)`` tuple. ``secret`` is empty for negative examples."""
        assigned, in_url = self.assigned, self.in_url
        generate_value, format_value, names, is_secret = self.pick(
            (self.branded, assigned, KEY_NAMES, True),
            (self.branded, assigned, None, True),
            (
                self.random_key,
                assigned,
                [*KEY_NAMES, "Authorization: Basic", "Bearer"],
                True,
            ),
            (self.random_key, assigned, None, True),
            (self.hexadecimal, assigned, KEY_NAMES, True),
            (self.hexadecimal, assigned, [*KEY_NAMES, *PASSWORD_NAMES, "Bearer"], True),
            (self.password, assigned, PASSWORD_NAMES, True),
            (
                self.password,
                self.pick(self.in_login, self.in_sentence),
                PASSWORD_NAMES,
                True,
            ),
            (
                self.pick(self.generated, self.hexadecimal),
                self.in_login,
                PASSWORD_NAMES,
                True,
            ),
            (self.generated, assigned, KEY_NAMES + PASSWORD_NAMES, True),
            (self.passphrase, self.on_own_line, [*PASSWORD_NAMES, "secret"], True),
            (self.long_passphrase, self.in_sentence, PASSWORD_NAMES, True),
            (
                partial(self.long_passphrase, " "),
                self.on_own_line,
                ["passphrase"],
                True,
            ),
            (
                self.pick(self.word, self.passphrase),
                self.in_quotes,
                PASSWORD_NAMES,
                True,
            ),
            (
                self.pick(self.url_id, self.hexadecimal),
                in_url,
                [*KEY_NAMES, "sig"],
                True,
            ),
            (self.url_id, self.pick(in_url, self.in_hook), [*KEY_NAMES, "sig"], True),
            (self.random_key, assigned, NON_SECRET_NAMES, False),
            (self.hexadecimal, assigned, NON_SECRET_NAMES, False),
            (self.hexadecimal, assigned, None, False),
            (self.placeholder, assigned, KEY_NAMES + PASSWORD_NAMES, False),
            (
                self.placeholder,
                self.pick(self.on_own_line, self.in_login),
                PASSWORD_NAMES,
                False,
            ),
            (self.identifier, assigned, KEY_NAMES + NON_SECRET_NAMES, False),
            (self.identifier, assigned, None, False),
            (self.product_code, assigned, self.pick(None, None, ["key"]), False),
            (self.camel_case, assigned, None, False),
            (self.file_path, assigned, self.pick(None, None, KEY_NAMES), False),
            (self.compound, assigned, None, False),
            (self.word, self.in_sentence, KEY_NAMES + PASSWORD_NAMES, False),
            (
                self.pick(self.word, self.hyphenated),
                self.in_sentence,
                PASSWORD_NAMES,
                False,
            ),
            (self.pick(self.identifier, self.product_code), in_url, None, False),
            (self.pick(self.url_id, self.hexadecimal), in_url, None, False),
            (
                self.pick(self.url_id, self.identifier),
                in_url,
                NON_SECRET_URL_PARAMS,
                False,
            ),
        )
        value = generate_value()
        snippet = format_value(
            names and self.pick(str, str, str.upper)(self.pick(*names)), value
        )
        label_paths = CONFIG_PATHS if is_secret else NON_SECRET_PATHS
        path = self.pick(
            *GENERIC_PATHS * 6, *CONFIG_PATHS, *NON_SECRET_PATHS, *label_paths * 2
        )
        text = " ".join([*self.some_words(0, 4), snippet, *self.some_words(0, 4)])
        return text, path, value if is_secret else ""

    def pick(self, *options):
        return self.random.choice(options)

    def some_words(self, min_words: int, max_words: int) -> list[str]:
        return self.random.choices(
            self.words, k=self.random.randint(min_words, max_words)
        )

    def drawn(self, alphabet: str, length: int) -> str:
        return "".join(self.random.choices(alphabet, k=length))

    def assigned(self, name: str | None, value: str) -> str:
        if name:
            return self.pick(*ASSIGNMENT_TEMPLATES).format(name, value) + self.pick(
                "", "\n"
            )
        return self.pick("{1}", "{1}", "{1}.", '{0}("{1}")', "{0}: {1}").format(
            self.word(), value
        )

    def on_own_line(self, name: str, value: str) -> str:
        if " " in value and name.lower() != "passphrase":
            return self.in_quotes(name, value)
        return self.pick(*ASSIGNMENT_TEMPLATES[:-1]).format(name, value) + "\n"

    def in_quotes(self, name: str, value: str) -> str:
        return self.pick(
            *(template for template in ASSIGNMENT_TEMPLATES if template[-1] != "}")
        ).format(name, value)

    def in_sentence(self, name: str, value: str) -> str:
        return f"{name}{self.pick(':', ' is')} {value}{self.pick('', '', ',', '.')} {self.word()}"

    def in_login(self, _: str, value: str) -> str:
        return f"{self.pick('postgres', 'https')}://{self.word()}:{value}@{self.word()}.example/app"

    def in_url(self, parameter: str | None, value: str) -> str:
        base_url = "/".join([f"https://{self.word()}.example", *self.some_words(0, 3)])
        if not parameter:
            return f"{base_url}/{value}{self.pick('', '', '.html', '/' + self.word())}"
        other_params = [f"{word}={self.word()}" for word in self.some_words(0, 2)]
        return f"{base_url}?" + "&".join(
            sorted([f"{parameter}={value}", *other_params])
        )

    def in_hook(self, _: str, value: str) -> str:
        url_template = self.pick("hooks.{}.example/services", "{}.example/api/webhooks")
        return f"https://{url_template.format(self.word())}/{self.drawn(digits + 'ABC/', 20)}/{value}"

    def word(self) -> str:
        return self.random.choice(self.words)

    def url_id(self) -> str:
        return self.drawn(
            self.pick(_BASE62, _BASE62 + "_-"), self.random.randint(20, 70)
        )

    def passphrase(self) -> str:
        words = map(self.pick(str, str, str.title), self.some_words(2, 5))
        return self.pick("", "", "-", " ").join(words) + self.pick(
            "", "", self.drawn(digits, 2)
        )

    def long_passphrase(self, separator: str = "") -> str:
        return separator.join(self.some_words(3, 6))

    def hyphenated(self) -> str:
        return "-".join(self.some_words(2, 2))

    def product_code(self) -> str:
        """Join abbreviations, numbers and words to resemble a cipher suite name or product code."""
        count = self.random.randint(4, 9)
        parts = (self.pick(*[self.abbreviation] * 4, self.word)() for _ in range(count))
        return self.pick(*"_-").join(map(self.pick(str, str.upper, str.title), parts))

    def file_path(self) -> str:
        def generate_segment() -> str:
            parts = self.some_words(1, 2) + [
                self.abbreviation() for _ in range(self.pick(0, 0, 2))
            ]
            return self.pick("", "-", "_").join(map(self.pick(str, str.title), parts))

        return self.pick("", "/") + "/".join(
            generate_segment() for _ in range(self.random.randint(2, 8))
        )

    def camel_case(self) -> str:
        parts = [word.title() for word in self.some_words(2, 4)]
        parts += (self.abbreviation().upper() for _ in range(self.random.randint(1, 4)))
        parts += self.random.sample(["And", "By", "To", "With", "_", "/", "-"], 2)
        return "".join(self.random.sample(parts, len(parts)))

    def abbreviation(self) -> str:
        letters = self.drawn(ascii_lowercase, self.random.randint(2, 5))
        number = self.drawn(digits, self.random.randint(1, 4))
        return self.pick(letters, letters, number, letters + number)

    def branded(self) -> str:
        """Generate a key identifiable by a publicly documented prefix or PEM header and footer."""
        pem_body = "\n".join(
            self.drawn(_BASE62 + "+/", 64) for _ in range(self.random.randint(1, 6))
        )
        return self.pick(
            "AKIA" + self.drawn(ascii_uppercase + digits, 16),
            "AKIA" + self.drawn(ascii_uppercase + "234567", 16),
            "AIza" + self.drawn(_BASE62 + "_-", 35),
            "ghp_" + self.drawn(_BASE62, 36),
            "sk_live_" + self.drawn(_BASE62, 24),
            f"xoxb-{self.drawn(digits, 12)}-{self.drawn(_BASE62, 24)}",
            f"xoxp-{self.drawn(digits, 12)}-{self.drawn(digits, 12)}-{self.drawn(_HEX, 32)}",
            "eyJ"
            + ".".join(self.drawn(_BASE62 + "_-", length) for length in (33, 70, 43)),
            f"-----BEGIN PRIVATE KEY-----\n{pem_body}\n-----END PRIVATE KEY-----",
        )

    def random_key(self) -> str:
        alphabet = self.pick(
            _BASE62, _BASE62 + "+/", _BASE62 + "_-", ascii_lowercase + digits
        )
        return self.drawn(alphabet, self.random.randint(20, 64)) + self.pick(
            "", "", "=", "=="
        )

    def hexadecimal(self) -> str:
        lengths = self.pick([24], [32], [40], [40], [64], [128], [8, 4, 4, 4, 12])
        value = "-".join(self.drawn(_HEX, length) for length in lengths)
        return self.pick(value, value, value.upper())

    def password(self) -> str:
        word = self.pick(str, str.title)("".join(self.some_words(1, 2)))
        number = self.drawn(digits, self.random.randint(1, 4))
        stem = self.pick(word, word, word.translate(str.maketrans("aeio", "@310")))
        return stem + number + self.pick("", "!", "#")

    def generated(self) -> str:
        symbols = self.pick("", "!#%&*", "$()+=^_-")
        alphabet = self.pick(_BASE62, ascii_lowercase + digits) + symbols
        return self.drawn(alphabet, self.random.randint(8, self.pick(20, 20, 50)))

    def placeholder(self) -> str:
        name = self.pick(*KEY_NAMES, *PASSWORD_NAMES)
        return self.pick(
            self.pick(*sorted(PLACEHOLDER_WORDS))
            + self.pick("", f"_{name}", f"-{name}-here"),
            f"<YOUR_{name.upper()}>",
            f"${{{name.upper()}}}",
            f"{{{{{name}}}}}",
            f"{self.pick('settings', 'self', 'args', 'process.env')}.{name}",
            ".".join(self.some_words(2, 3)) + self.pick("", "()", "[", f"({name})"),
            f"{self.word().title()} your {name}",
            self.pick("os.environ[", "os.getenv(", f"get_{name}()"),
            self.pick(*"xX0*") * self.random.randint(8, 40),
            (digits + ascii_lowercase)[: self.random.randint(10, 36)],
        )

    def identifier(self) -> str:
        words = self.some_words(3, 6) + self.pick([], [], [self.drawn(digits, 4)])
        joined = self.pick(*"_-/").join(words)
        pascal_case = "".join(map(str.title, words))
        return self.pick(
            joined,
            joined,
            joined.upper(),
            pascal_case,
            self.drawn(digits, 24),
            "-" * 30,
        )

    def compound(self) -> str:
        """Generate a long uppercase word that only partially matches dictionary words."""
        parts = (word[: self.random.randint(2, 6)] for word in self.some_words(10, 10))
        return "".join(parts)[: self.random.randint(20, 26)].upper()
