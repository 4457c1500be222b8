"""Detect person names in text and generate surrogates of the same gender and script.

A name is either a known given name followed by a capitalised word, or the capitalised words after
a title. Once a name is detected, each of its words is matched throughout that document.
"""

from __future__ import annotations

import hmac
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    concat,
    initcap,
    lit,
    map_from_arrays,
    nullif,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    substr,
    transform,
    when,
)

# Maps (index, bound) to a keyed pseudorandom integer below bound, with a separate draw per index.
RandomSource = Callable[[Column | int, Column | int], Column]

# Common given names by script and typical gender, excluding names that are also common words.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """Alice Amanda Anna Barbara Camille Carmen Catherine Charlotte Claudia
        Elizabeth Emily Emma Fatima Françoise Greta Hannah Helga Ingrid Isabel Jane Jennifer Jessica
        Julia Karen Laura Linda Lisa Lucía Margaret Maria Marie Mary María Michelle Monika Nancy
        Nathalie Olivia Patricia Priya Rebecca Sabine Sarah Sofia Sophie Susan Ursula""".split(),
    (
        "Latin",
        "male",
    ): """Ahmed Alejandro Andrew Anthony Antonio Brian Carlos Charles Christopher
        Daniel David Diego Edward François George Hans Henry Jacques James Javier John Joseph José
        Juan Jürgen Kevin Klaus Luis Lukas Manuel Matthew Michael Miguel Mohammed Nicolas Pablo Paul
        Peter Philippe Pierre Richard Robert Stefan Steven Thomas William Wolfgang""".split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Сергей".split(),
    ("Greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    ("Greek", "male"): "Γεώργιος Γιώργος Δημήτρης Ιωάννης Κωνσταντίνος Νίκος".split(),
}
_TITLES = "Mr Mrs Ms Mx Dr Prof Herr Frau Monsieur Madame Mme Mlle Señor Señora Sra Srta".split()

# Consonants and vowels used to generate synthetic family names.
_LETTERS_BY_SCRIPT = {
    "Latin": ("bdfgklmnprstvz", "aeiou"),
    "Cyrillic": ("бвгдзклмнпрст", "аеиоу"),
    "Greek": ("βγδζκλμνπρτφ", "αειο"),
}
# Pairs of (gendered ending pattern, replacement suffix of the same gender). The first match is used.
_FAMILY_NAME_SUFFIXES = {
    "Latin": (
        ("ov[aá]$", "nova"),
        ("[sc]ka$", "wska"),
        ("[oe]v$", "nov"),
        ("[sc]ki$", "wski"),
    ),
    "Cyrillic": (("[ая]$", "нова"), ("[вйн]$", "нов"), ("", "нко")),
    "Greek": (("ς$", "λάκης"), ("", "λάκη")),
}

_ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names]
_GIVEN_NAME_PATTERN = f"(?:{'|'.join(_ALL_GIVEN_NAMES)})"
_NAME_WORD_PATTERN = r"(?:O['’])?\p{Lu}\p{Ll}++(?:-?\p{Lu}\p{Ll}++)?"
_PERSON_NAME_PATTERN = (
    r"(?=\p{Lu}\p{Ll}++\.? \p{Lu})(?<!\p{L})"
    rf"(?:(?:(?:{'|'.join(_TITLES)})\.? ){{1,3}}|(?={_GIVEN_NAME_PATTERN} (?:\p{{Lu}}\. )?{_NAME_WORD_PATTERN}))"
    rf"((?:{_GIVEN_NAME_PATTERN} ){{1,3}}(?:\p{{Lu}}\. )?{_NAME_WORD_PATTERN}|{_NAME_WORD_PATTERN}(?: {_NAME_WORD_PATTERN})?)"
)


def contains_person_name(text: Column) -> Column:
    return text.rlike(_PERSON_NAME_PATTERN)


def build_name_pattern(text: Column) -> Column:
    """Build a regex matching each word of the names in ``text``, or null if there are none."""
    names = array_join(regexp_extract_all(text, lit(_PERSON_NAME_PATTERN), 1), " ")
    words = array_distinct(regexp_extract_all(names, lit(_NAME_WORD_PATTERN), 0))
    # Sort descending so that a compound name is matched before its prefix.
    alternation = nullif(array_join(sort_array(words, asc=False), "|"), lit(""))
    return concat(lit(r"(?=\p{Lu})(?<!\p{L})(?:"), alternation, lit(r")(?!\p{L})"))


def is_name_word(mention: Column) -> Column:
    return mention.rlike(f"^{_NAME_WORD_PATTERN}$")


def is_given_name(word: Column) -> Column:
    return word.rlike(f"^{_GIVEN_NAME_PATTERN}$")


def generate_given_name(name: Column, key: bytes) -> Column:
    """Map a given name to its successor in a keyed cyclic permutation of its name list.

    No name maps to itself, and no two names share a surrogate.
    """
    successors = {}
    for names in GIVEN_NAMES.values():
        cycle = sorted(
            names,
            key=lambda given_name: hmac.digest(key, given_name.encode(), "sha256"),
        )
        successors.update(zip(cycle, cycle[1:] + cycle[:1]))
    keys, values = (
        split(lit(" ".join(name_list)), " ") for name_list in zip(*successors.items())
    )
    return map_from_arrays(keys, values)[name]


def generate_family_name(name: Column, rng: RandomSource, syllables: int) -> Column:
    """Generate a synthetic family name in the same script, preserving the gender of any suffix."""

    def generate_for_script(script: str) -> Column:
        def pick_letter(index: Column) -> Column:
            consonant, vowel = (
                random_character(letters, rng, index)
                for letters in _LETTERS_BY_SCRIPT[script]
            )
            return when(index % 2 == 1, consonant).otherwise(vowel)

        stem = array_join(
            transform(sequence(lit(1), lit(2 * syllables)), pick_letter), ""
        )
        suffixes = (
            when(name.rlike(pattern), suffix)
            for pattern, suffix in _FAMILY_NAME_SUFFIXES[script]
        )
        return initcap(concat(stem, coalesce(*suffixes, lit("n"))))

    return (
        when(name.rlike(r"\p{IsCyrillic}"), generate_for_script("Cyrillic"))
        .when(name.rlike(r"\p{IsGreek}"), generate_for_script("Greek"))
        .otherwise(generate_for_script("Latin"))
    )


def random_character(characters: str, rng: RandomSource, index: Column | int) -> Column:
    """Pick one of ``characters`` using the value that ``rng`` draws for ``index``."""
    return substr(lit(characters), rng(index, len(characters)) + 1, lit(1))
