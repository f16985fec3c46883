"""Replacing personal data by surrogates of the same kind and format.

Each entity found in a text is exchanged for another value that could stand in
its place: a card number keeps its issuer and a valid check digit, a first name
keeps gender and script, a phone number its punctuation. The exchange is a
keyed permutation of all values of that form. So an entity has the same
surrogate wherever it is mentioned, and two entities never share one, without
any table of names that tasks would have to agree on.
"""

from __future__ import annotations

import hashlib
import ipaddress
import re
import secrets
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedroute.session import ship_package

# Letters that stand in for each other: by script, and vowels for vowels so that names can be spoken.
ALPHABETS = (
    "0123456789",
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "áéíóú",
    "àèìòù",
    "äöü",
    "аеиоуэюя",
    "бвгджзклмнпрстфхцчшщ",
    "αεηιουω",
    "βγδζθκλμνξπρστφχψ",
)
HEX = ("0123456789abcdef",)

# Common first names by gender and script.
FIRST_NAMES = (
    ("Anna", "Maria", "Laura", "Julia", "Sarah", "Emma", "Sophie", "Claire", "Elena", "Lucia", "Carmen", "Petra", "Emily", "Alice"),
    ("John", "Peter", "Thomas", "Michael", "David", "James", "Robert", "Paul", "Pierre", "Carlos", "Miguel", "Hans", "Klaus", "Daniel"),
    ("Анна", "Мария", "Елена", "Ольга", "Наталья", "Татьяна", "Ирина", "Светлана"),
    ("Иван", "Сергей", "Алексей", "Дмитрий", "Андрей", "Михаил", "Николай", "Павел"),
)
TITLES = ("Mr", "Mrs", "Ms", "Dr", "Prof", "Herr", "Frau", "Monsieur", "Madame", "Mme", "Señor", "Señora")

# IPv4 networks set aside for special purposes, such as private use; all other addresses are public.
NETWORKS = tuple(
    map(
        ipaddress.ip_network,
        (
            "0.0.0.0/8",
            "10.0.0.0/8",
            "100.64.0.0/10",
            "127.0.0.0/8",
            "169.254.0.0/16",
            "172.16.0.0/12",
            "192.0.0.0/24",
            "192.0.2.0/24",
            "192.88.99.0/24",
            "192.168.0.0/16",
            "198.18.0.0/15",
            "198.51.100.0/24",
            "203.0.113.0/24",
            "224.0.0.0/4",
            "240.0.0.0/4",
        ),
    )
)

_NAME = r"[^\W\d_a-zа-яα-ω][^\W\d_]+"
_FIRST = "|".join(name for names in FIRST_NAMES for name in names)
PATTERNS = (
    ("secret", r"\bAKIA[0-9A-Z]{16}\b|\b(?i:password|passwd|token|secret|api[_-]?key)\s*[=:]\s*[\"']?[^\s\"']{8,}"),
    ("email", r"[\w.+-]+@[\w-]+(?:\.[\w-]+)*\.[^\W\d_]{2,}"),
    ("iban", r"\b[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"),
    ("address", r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d.]*\d)"),
    ("phone", r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{3}[ .-])\d{3}[ .-]?\d{3,4}\b|\+\d{1,3}(?:[ .-]?\d){7,12}\b"),
    ("card", r"\b\d(?:[ -]?\d){12,18}\b"),
    ("number", r"\b\d{3}-\d\d-\d{4}\b"),
    ("person", rf"\b(?:(?:{'|'.join(TITLES)})\.? {_NAME}(?: {_NAME})?|(?:{_FIRST}) {_NAME})"),
)
# Every entity holds one of these: quick searches for the lines worth a closer look.
SIGNS = (re.compile("[0-9@=:]"), re.compile("|".join(sorted({"AKIA", *TITLES, *_FIRST.split("|")}))))


class Permutation:
    """Keyed permutations of strings in which every character keeps its alphabet and case."""

    def __init__(self, key: bytes):
        self.key = key

    def _pad(self, tag: str, turn: int, value: int, size: int) -> int:
        n = size.bit_length() // 8 + 9
        text = b"%b|%b|%d|%d" % (self.key, tag.encode(), turn, value)
        return int.from_bytes(hashlib.shake_256(text).digest(n), "little") % size

    def _turn(self, pair: list[int], sizes: tuple[int, int], tag: str, back: bool) -> None:
        """Eight turns in which one half is moved by a keyed hash of the other; ``back`` undoes them."""
        for turn in reversed(range(8)) if back else range(8):
            side = turn % 2
            pad = self._pad(f"{tag}{sizes}", turn, pair[1 - side], sizes[side])
            pair[side] = (pair[side] - pad if back else pair[side] + pad) % sizes[side]

    def replace(
        self,
        text: str,
        tag: str,
        alphabets: tuple[str, ...] = ALPHABETS,
        accept: Callable[[str], bool] = lambda _: True,
    ) -> str:
        """The next accepted value after ``text`` in a keyed cycle through all values of its form.

        ``accept`` must hold for ``text`` itself. Following one cycle means that
        different values get different surrogates, and none its own, unless it
        is the only accepted one.
        """
        places = [(i, a, a.index(c)) for i, c in enumerate(text.lower()[: len(text)]) if (a := next((a for a in alphabets if c in a), None))]
        half = len(places) // 2
        sizes = [1, 1]
        pair = [0, 0]
        for j, (_, alphabet, digit) in enumerate(places):
            side = int(j >= half)
            pair[side] = pair[side] * len(alphabet) + digit
            sizes[side] *= len(alphabet)
        shape = (sizes[0], sizes[1])
        self._turn(pair, shape, tag, back=False)
        at = pair[0] * sizes[1] + pair[1]
        while True:
            at = (at + 1) % (sizes[0] * sizes[1])
            now = [at // sizes[1], at % sizes[1]]
            self._turn(now, shape, tag, back=True)
            chars = list(text)
            for j in reversed(range(len(places))):
                i, alphabet, _ = places[j]
                side = int(j >= half)
                now[side], digit = divmod(now[side], len(alphabet))
                chars[i] = alphabet[digit].upper() if text[i].isupper() else alphabet[digit]
            found = "".join(chars)
            if accept(found):
                return found


def _luhn(digits: str) -> bool:
    """Whether the last digit of a card number is its check digit."""
    doubled = (int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits)))
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _network(address: ipaddress.IPv4Address) -> ipaddress.IPv4Network | None:
    """The special network that an address lies in."""
    return next((network for network in NETWORKS if address in network), None)


def _in_format(digits: str, model: str) -> str:
    """The digits with the punctuation of ``model``."""
    rest = iter(digits)
    return "".join(next(rest) if c.isdigit() else c for c in model)


class Replacer:
    """Finds the entities of a text and replaces each by kind."""

    def __init__(self, key: bytes):
        self.permutation = Permutation(key)
        self.find = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS))
        self.known: dict[tuple[str, str], str] = {}

    def secret(self, text: str) -> str:
        at = 4 if text.startswith("AKIA") else re.match(r".*?[=:]\s*[\"']?", text, re.DOTALL).end()
        value = text[at:]
        plain = re.fullmatch(r"[0-9a-f]+", value)
        return text[:at] + self.permutation.replace(value, "secret", HEX if plain else ALPHABETS)

    def email(self, text: str) -> str:
        name, _, domain = text.partition("@")
        host, _, top = domain.rpartition(".")
        return f"{self.permutation.replace(name, 'name')}@{self.permutation.replace(host, 'host')}.{top}"

    def iban(self, text: str) -> str:
        plain = text.replace(" ", "")
        account = self.permutation.replace(plain[4:], "iban")
        value = int("".join(str(int(c, 36)) for c in account + plain[:2] + "00"))
        rest = iter(f"{plain[:2]}{98 - value % 97:02d}{account}")
        return "".join(c if c == " " else next(rest) for c in text)

    def address(self, text: str) -> str:
        """Another address of the same special network, or another public one; what is no address stays none."""
        parts = [int(part) for part in text.split(".")]
        if max(parts) > 255:

            def octets(digits: str) -> list[int]:
                return [int(digits[i : i + 3]) for i in range(0, 12, 3)]

            found = self.permutation.replace("".join(f"{p:03d}" for p in parts), "no address", accept=lambda x: max(octets(x)) > 255)
            return ".".join(map(str, octets(found)))
        address = ipaddress.IPv4Address(bytes(parts))
        network = _network(address)
        start, bits = (int(network.network_address), 32 - network.prefixlen) if network else (0, 32)

        def other(digits: str) -> ipaddress.IPv4Address:
            return ipaddress.IPv4Address(start + int(digits, 2))

        number = f"{int(address) - start:0{bits}b}"
        found = self.permutation.replace(number, f"address {network}", ("01",), lambda x: _network(other(x)) == network)
        return str(other(found))

    def phone(self, text: str) -> str:
        code = re.match(r"\+\d{1,3}(?=[ .(-])|\+\d|", text).end()
        digits = re.sub(r"\D", "", text[code:])
        wanted = digits[0] in "01"
        found = self.permutation.replace(digits, "phone", accept=lambda x: (x[0] in "01") is wanted)
        return text[:code] + _in_format(found, text[code:])

    def card(self, text: str) -> str:
        digits = re.sub(r"\D", "", text)
        wanted = _luhn(digits)
        found = self.permutation.replace(digits[1:], f"card{digits[0]}", accept=lambda x: _luhn(digits[0] + x) is wanted)
        return _in_format(digits[0] + found, text)

    def number(self, text: str) -> str:
        return _in_format(self.permutation.replace(re.sub(r"\D", "", text), "number"), text)

    def name(self, text: str) -> str:
        """A first name of the same gender and script, or a family name spelt with the same kinds of letters."""
        for i, names in enumerate(FIRST_NAMES):
            if text in names:
                order = sorted(names, key=lambda n: hashlib.shake_256(self.permutation.key + n.encode()).digest(8))
                return order[(order.index(text) + 1) % len(order)]
        return self.permutation.replace(text, "family", accept=lambda x: not any(x in names for names in FIRST_NAMES))

    def person(self, text: str) -> str:
        return " ".join(w if w.rstrip(".") in TITLES else self._cached("name", w) for w in text.split(" "))

    def _cached(self, kind: str, text: str) -> str:
        found = self.known.get((kind, text))
        if found is None:
            if len(self.known) > 100_000:
                self.known.clear()
            found = self.known[kind, text] = getattr(self, kind)(text)
        return found

    def replace(self, text: str) -> tuple[str, list[str]]:
        """The text with surrogates, and the kinds of the entities that were replaced."""
        kinds: list[str] = []
        people: set[str] = set()

        def change(match: re.Match) -> str:
            kinds.append(match.lastgroup)
            if match.lastgroup == "person":
                people.update(w for w in match[0].split(" ") if w.rstrip(".") not in TITLES)
            done.append(self._cached(match.lastgroup, match[0]))
            return f"\0{len(done) - 1}\0"

        done: list[str] = []  # held back, so that a surrogate isn't replaced again
        parts, at = [], 0
        for place in sorted(m.start() for sign in SIGNS for m in sign.finditer(text)):
            if place < at:
                continue
            begin, end = text.rfind("\n", at, place) + 1 or at, text.find("\n", place)
            end = len(text) if end < 0 else end
            parts += [text[at:begin], self.find.sub(change, text[begin:end].replace("\0", "\ufffd"))]
            at = end
        text = "".join([*parts, text[at:]])
        if people:
            # Later mentions of a person by one name only.
            again = re.compile(rf"\b(?:{'|'.join(map(re.escape, sorted(people)))})\b")
            text = again.sub(lambda m: self._cached("name", m[0]), text)
        return (re.sub(r"\0(\d+)\0", lambda m: done[int(m[1])], text) if done else text), kinds


def replace_personal_data(
    docs: DataFrame, key: bytes | None = None, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id, text, replaced``: every text with surrogates, and the kinds of what was replaced, in order.

    The same ``key`` gives the same surrogates in every run and table; without
    one, each call draws its own and its surrogates can't be traced back. A
    null text stays null and an empty one empty. Rows are independent, so
    repeated rows stay equal and an empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    key = key or secrets.token_bytes(32)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        replacer = Replacer(key)
        for batch in batches:
            found = [(None, []) if t is None else replacer.replace(t) for t in batch["text"]]
            yield pd.DataFrame(
                {"doc_id": batch["doc_id"], "text": [t for t, _ in found], "replaced": [k for _, k in found]}
            )

    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInPandas(
        run, f"doc_id {docs.schema[doc_id].dataType.simpleString()}, text string, replaced array<string>"
    )
