"""Finding personal data and credentials in text, in built-in operators only.

A *mention* is a stretch of text that one of the patterns matches. It divides into *parts*: the sensitive ones have a
``kind``, and those without one, such as a title or a country code, only give context.
"""

import itertools
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from operator import itemgetter

from pyspark.sql import Column
from pyspark.sql import functions as F

from reeltrace.functions.base import any_of
from reeltrace.llm.corpus import typed_literal

# Common given names by script and gender. A name is only ever replaced by another of its own list.
GIVEN_NAMES = {
    "latin female": (
        "Alice Amanda Amy Ana Angela Anna Ashley Barbara Beatriz Betty Brigitte Camila Carmen Caroline Catherine "
        "Christine Claire Claudia Deborah Donna Dorothy Elena Elizabeth Emily Emma Fatima Fernanda Francesca Gabriela "
        "Helen Isabel Jane Jennifer Jessica Julia Juliana Karen Kimberly Laura Linda Lisa Lucía Margaret Maria María "
        "Marie Mary Melissa Michelle Monika Nancy Nicole Olivia Patricia Priya Rachel Rebecca Sabine Sandra Sarah "
        "Sharon Sophie Stephanie Susan Teresa Ursula"
    ).split(),
    "latin male": (
        "Ahmed Alexander Andreas Andrew Anthony Antonio Benjamin Brian Carlos Charles Christopher Daniel David Donald "
        "Edward Eric Francisco François George Giuseppe Hans Jacob Jacques James Jason Javier Jeffrey João John "
        "Jonathan Jorge José Joseph Joshua Juan Kenneth Kevin Klaus Lucas Luis Manuel Marco Matthew Michael Miguel "
        "Mohammed Nicholas Patrick Paul Paulo Pedro Peter Pierre Rahul Richard Robert Ronald Ryan Samuel Stefan "
        "Stephen Steven Thomas Timothy William Wolfgang"
    ).split(),
    "cyrillic female": "Анна Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    "cyrillic male": "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей".split(),
    "greek female": "Αικατερίνη Βασιλική Ελένη Μαρία Σοφία".split(),
    "greek male": "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος".split(),
}

# Titles by the gender that they show, and the small words that join the parts of a name.
TITLES = {
    "female": ("Frau", "Miss", "Mme", "Mrs", "Ms", "Sra"),
    "male": ("Herr", "Mr", "Sr"),
    None: ("Dr", "Prof"),
}
PARTICLES = (
    "bin",
    "da",
    "das",
    "de",
    "del",
    "della",
    "der",
    "di",
    "do",
    "dos",
    "du",
    "ibn",
    "la",
    "van",
    "von",
)

# Surnames that, standing alone, are far more often an ordinary word.
COMMON_WORDS = (
    "April",
    "August",
    "Can",
    "Day",
    "Do",
    "Friday",
    "He",
    "June",
    "March",
    "May",
    "So",
    "Will",
)

SECRET_LABELS = ("api_key", "apikey", "passwd", "password", "secret", "token")

_ALL_TITLES = sorted(title for titles in TITLES.values() for title in titles)
_KEY_PREFIXES = ("AKIA", "ASIA")
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX_PAIR = r"\p{XDigit}{2}"
_HEX_GROUP = r"\p{XDigit}{1,4}"
# The first group of a global, private or link-local IPv6 address. Asking for it spares code such as "add::face".
_IPV6_SCOPE = r"(?:[23]\p{XDigit}{3}|(?i:f[cd])\p{XDigit}{2}|(?i:fe80)):"
# What follows an IBAN's check digits, in one piece or in fours. Words in capitals after it are no part of it.
_COMPACT_BBAN = r"[A-Z\d]{4}(?:[A-Z]{0,4}\d){7}[A-Z\d]{0,19}"
_SPACED_BBAN = r" [A-Z\d]{4}(?:(?: (?![A-Z]{4})[A-Z\d]{4}){2,6}(?: [A-Z]?\d[A-Z\d]{0,2})?| \d{4} \d{3})"
# Scripts that put no space between words, or none before an ending. A value may stand right next to their letters.
_UNSPACED_SCRIPTS = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsHangul}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{Lm}"
_WORD_CHARACTER = rf"[\p{{L}}\p{{N}}&&[^{_UNSPACED_SCRIPTS}]]"
_WORD_START = rf"(?<!{_WORD_CHARACTER})"
_WORD_END = rf"(?!{_WORD_CHARACTER})"

_CAPITALISED_WORD = r"(?:[DO]['’])?\p{Lu}\p{Ll}++(?:[-'’]?\p{Lu}\p{Ll}++)*+"
_UPPERCASE_WORD = r"(?:[DO]['’])?\p{Lu}{2,}+(?:-\p{Lu}{2,}+)*+"
_INITIAL = r"\p{Lu}\."
_MAILBOX = rf"{_WORD_CHARACTER}[{_WORD_CHARACTER}._%+-]{{0,63}}+"
_DOMAIN = (
    rf"(?:[\p{{L}}\p{{N}}-]{{1,63}}+\.){{1,8}}[\p{{L}}&&[^{_UNSPACED_SCRIPTS}]]{{2,24}}"
)

# For each kind, the pattern of the context before the value and that of the value. The first kind that fits counts.
_ENTITY_PATTERNS = (
    ("email", "", f"{_MAILBOX}@{_DOMAIN}"),
    (
        "secret",
        rf"(?i:{'|'.join(SECRET_LABELS)})[\"']? ?[=:] ?[\"']?",
        r"(?=[^\s\"',;]{0,64}\d)[^\s\"',;]{5,}[\w=]",
    ),
    (
        "secret",
        "|".join([*_KEY_PREFIXES, "gh[pousr]_", "sk-", "xox[abp]-"]),
        r"[A-Za-z0-9_-]{16,}",
    ),
    ("ip", "", rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"),
    (
        "ipv6",
        _IPV6_SCOPE,
        rf"{_HEX_GROUP}(?::{_HEX_GROUP}){{6}}|(?:{_HEX_GROUP}:){{0,5}}(?::{_HEX_GROUP}){{1,6}}",
    ),
    ("mac", "", rf"{_HEX_PAIR}(?:(?::{_HEX_PAIR}){{5}}|(?:-{_HEX_PAIR}){{5}})"),
    ("iban", "", rf"[A-Z]{{2}}\d\d(?:{_COMPACT_BBAN}|{_SPACED_BBAN})"),
    ("card", "", r"\d{4}(?:[ -]?\d{4}){3}|3\d{3}[ -]?\d{6}[ -]?\d{5}"),
    ("national_id", "", r"\d{3}-\d{2}-\d{4}|\d{3}\.\d{3}\.\d{3}-\d{2}"),
    (
        "phone",
        r"(?:\+\d{1,3}[ .-]?)?",
        r"\(\d{2,4}\)[ .-]?\d{3,5}[ .-]?\d{4}|\d{3}[.-]\d{3}[.-]\d{4}",
    ),
    ("phone", r"\+(?:[17]|\d{2,3}(?=[ .-])|\d\d)[ .-]?", r"\d(?:[ .-]?\d){6,11}"),
    ("phone", "", r"(?<!\d )[2-9]\d\d [2-9]\d\d[ -]\d{4}(?! \d)"),
)


@dataclass(frozen=True)
class EntityDetector:
    """Finds e-mail, IP and MAC addresses, credentials, IBANs, card, national id and phone numbers, and people.

    A person is one of ``given_names`` or a title, with all the capitalised words, initials and particles that follow.
    In capitals nothing shows where a name ends, so there it is the listed given names and one surname, or more where
    particles join them. A surname that a text has introduced is also found where it stands alone in the same text,
    unless it is one of ``EVERYDAY_WORDS``. The keys of ``given_names`` are a Unicode script and a gender.
    """

    given_names: Mapping[str, Sequence[str]] = field(
        default_factory=lambda: GIVEN_NAMES
    )

    @property
    def pattern(self) -> str:
        """The regular expression of a mention."""
        formats = "|".join(
            f"(?:{context})(?:{value})" for _, context, value in _ENTITY_PATTERNS
        )
        # Most places lie in or before a plain lower-case word. Ruling those out first saves trying every format there.
        return rf"(?<![a-z])(?![a-z]++[,.]?\s(?![=:])|\s){_WORD_START}(?:{formats}|{self._person}){_WORD_END}"

    def finds_any(self, text: Column) -> Column:
        """Whether ``text`` has a mention. Without a digit, a sign or a key's prefix, that can only be a person."""
        may_have_format = any_of(
            [text.rlike("[0-9:@_-]"), *map(text.contains, _KEY_PREFIXES)]
        )
        found = F.when(may_have_format, text.rlike(self.pattern)).otherwise(
            text.rlike(self._person + _WORD_END)
        )
        return F.coalesce(found, F.lit(False))

    def pattern_for(self, text: Column) -> Column:
        """``pattern``, widened by the surnames that ``text`` introduces."""
        people = F.regexp_extract_all(text, F.lit(self._person + _WORD_END), 0)
        words = F.regexp_extract_all(
            F.array_join(people, " "),
            F.lit(f"{_CAPITALISED_WORD}|{_UPPERCASE_WORD}"),
            0,
        )
        others = _with_uppercase_variants(
            [*self._names, *_ALL_TITLES, *COMMON_WORDS, *map(str.capitalize, PARTICLES)]
        )
        surnames = F.array_except(words, typed_literal(others, "array<string>"))
        # The last choice never matches. It keeps the group from being empty.
        return F.concat(
            F.lit(rf"{self.pattern}|(?=\p{{Lu}}){_WORD_START}(?:"),
            F.array_join(
                F.array_append(F.sort_array(surnames, asc=False), "(?!)"), "|"
            ),
            F.lit(f"){_WORD_END}"),
        )

    def parts(self, mention: Column) -> Column:
        """The parts of ``mention`` in order, as an array of ``kind``, ``surface`` and ``name_list``.

        Initials count as given names. So does an unlisted word between a title and a surname, and if the title shows a
        gender, ``name_list`` is the key of the list that the word would belong to.
        """

        def part(
            kind: Column | str | None, surface: Column, name_list: Column | None = None
        ) -> Column:
            kind, name_list = (
                F.lit(value).cast("string") for value in (kind, name_list)
            )
            return F.struct(
                kind.alias("kind"),
                surface.alias("surface"),
                name_list.alias("name_list"),
            )

        def name_part(word: Column) -> Column:
            after_title = word == F.regexp_extract(
                mention, rf"^{_title_pattern(_ALL_TITLES)}({_CAPITALISED_WORD}) ", 1
            )
            is_given = after_title | word.rlike(
                rf"^(?:\p{{Lu}}|{_alternation_pattern(_with_uppercase_variants(self._names))})$"
            )
            is_surname = word.rlike(r"^\p{Lu}") & ~word.isin(
                *_ALL_TITLES, *map(str.upper, PARTICLES)
            )
            kind = F.when(is_given, "given_name").when(is_surname, "surname")
            return part(kind, word, F.when(after_title, self._name_list(mention, word)))

        choices = []
        for kind, context, value in _ENTITY_PATTERNS:
            whole = f"^({context})({value})$"
            parts = part(None, F.regexp_extract(mention, whole, 1)), part(
                kind, F.regexp_extract(mention, whole, 2)
            )
            choices.append(F.when(mention.rlike(whole), F.array(*parts)))
        words = F.regexp_extract_all(
            mention, F.lit(f"(?s){_CAPITALISED_WORD}|{_UPPERCASE_WORD}|."), 0
        )
        return F.coalesce(*choices, F.transform(words, name_part))

    def _name_list(self, mention: Column, name: Column) -> Column:
        fitting = []
        for key in self.given_names:
            script, _, gender = key.partition(" ")
            if gender in TITLES:
                fitting.append(
                    F.when(
                        name.rlike(rf"^\p{{Is{script}}}")
                        & mention.rlike(_title_pattern(TITLES[gender])),
                        key,
                    )
                )
        return F.coalesce(*fitting, F.lit(None))

    @property
    def _names(self) -> list[str]:
        return sorted({name for names in self.given_names.values() for name in names})

    @property
    def _person(self) -> str:
        # Possessive repeats keep no way back, so a name of any length takes neither stack nor backtracking.
        initials = rf"(?:{_INITIAL} ?)*+"
        word = rf"{initials}(?:{_alternation_pattern(PARTICLES)} )*+{_CAPITALISED_WORD}{_WORD_END}"
        given = (
            rf"{_alternation_pattern(self._names)}(?:-{_CAPITALISED_WORD})?{_WORD_END}"
        )
        mixed_case = rf"(?:{_title_pattern(_ALL_TITLES)}{word}|{given})(?: {word})*+"

        particles = rf"(?:{_alternation_pattern(map(str.upper, PARTICLES))} )"
        surname = f"{_UPPERCASE_WORD}{_WORD_END}"
        given = rf"(?:{_alternation_pattern(map(str.upper, self._names))} (?=\p{{Lu}}[\p{{Lu}}.]))++"
        capitals = rf"(?=\p{{Lu}}{{2}}){given}{initials}{particles}*+{surname}(?: {particles}++{surname})*+"
        return rf"(?=\p{{Lu}}){_WORD_START}(?:{mixed_case}|{capitals})"


def _alternation_pattern(words: Iterable[str]) -> str:
    """A pattern for any of ``words``, grouped by their first letter so that most are never tried."""
    groups = itertools.groupby(sorted(words), itemgetter(0))
    choices = [
        f"{re.escape(first)}(?:{'|'.join(re.escape(word[1:]) for word in group)})"
        for first, group in groups
    ]
    return f"(?:{'|'.join(choices) or '(?!)'})"


def _title_pattern(titles: Iterable[str]) -> str:
    return rf"(?:{_alternation_pattern(titles)}\.? )++"


def _with_uppercase_variants(words: Sequence[str]) -> list[str]:
    return [*words, *map(str.upper, words)]
