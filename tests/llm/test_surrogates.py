"""Test replacing PII with surrogates. All people, addresses and numbers are fictitious."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from playgauge.llm import queries
from playgauge.llm.person_names import GIVEN_NAMES
from playgauge.llm.settings import SURROGATE_KEY_CONFIG, read_table
from playgauge.llm.surrogates import replace_personal_data
from tests.llm.support import documents, generate_prose, texts_table, write_corpus
from tests.support import assert_same_rows

SURROGATE_PATTERNS = {
    "jo.doe+7@mail.example.com": r"[a-z]{2}\.[a-z]{3}\+\d@[a-z]{4}\.example\.net",
    "JO.DOE+7@MAIL.EXAMPLE.COM": r"[A-Z]{2}\.[A-Z]{3}\+\d@[A-Z]{4}\.EXAMPLE\.NET",
    "почта@пример.example": r"[а-я]{5}@[а-я]{6}\.example\.net",
    "+1 (275) 555-0127": r"\+1 \([2-9]\d\d\) [2-9]\d\d-\d{4}",
    "275.555.0127": r"\d{3}\.\d{3}\.\d{4}",
    "+44 20 7946 0958": r"\+44 \d\d \d{4} \d{4}",
    "198.51.100.7": r"[12]\d\d\.\d\d\.[12]\d\d\.\d",
    "2001:db8::8a2e:7334": r"\d{4}:[a-f]{2}\d::\d[a-f]\d[a-f]:\d{4}",
    "4111111111111111": r"4\d{15}",
    "4111 1111 1111 1111": r"4\d{3}( \d{4}){3}",
    "DE89 3704 0044 0532 0130 00": r"DE\d\d( \d{4}){4} \d\d",
    "078-05-1120": r"9\d\d-\d\d-\d{4}",
}
TEXTS = {
    **{original: f"Before, {original}. After" for original in SURROGATE_PATTERNS},
    "row": "+44 20 7946 0958 198.51.100.7 4111111111111111 275.555.0127",
    "story": "Maria Lopez met Dr. John F. O'Neil. Later, Maria wrote to O'Neil about Lopezville.",
    "sequel": "Mrs. Lopez and Peter Lopez-Ruiz left.",
    "foreign": "Ольга Иванова и Иван Петров, Ελένη Παππά και Νίκος Παππάς",
    "harmless": "On 2024-05-17 at 12:30:45, v1.2.3.4.5 of a::b cost 4111111111111112 or 999.1.1.1 "
    "@ 3.14159265358979 in New York. Maria left.",
    "long": f"{generate_prose(0, 50_000)} 198.51.100.7",
}


def passes_luhn(number):
    digits = [int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(number))]
    return sum(sum(divmod(digit, 10)) for digit in digits) % 10 == 0


def replace(spark, texts, **options):
    result_df = replace_personal_data(
        texts_table(spark, enumerate(texts)), "test key", **options
    )
    return [text for _, text in sorted(result_df.collect())]


@pytest.fixture(scope="module")
def replaced(spark):
    return dict(zip(TEXTS, replace(spark, TEXTS.values()), strict=True))


@pytest.fixture(scope="module")
def surrogate(replaced):
    return {
        original: re.fullmatch(r"Before, (.*)\. After", replaced[original])[1]
        for original in SURROGATE_PATTERNS
    }


@pytest.mark.parametrize("original", SURROGATE_PATTERNS)
def test_surrogates_differ_from_originals_and_preserve_format(surrogate, original):
    assert surrogate[original] != original
    assert re.fullmatch(SURROGATE_PATTERNS[original], surrogate[original])


def test_surrogates_have_valid_checksums(surrogate):
    assert passes_luhn(surrogate["4111111111111111"])
    iban = surrogate["DE89 3704 0044 0532 0130 00"].replace(" ", "")
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def test_format_variants_of_same_entity_share_a_surrogate(surrogate):
    assert (
        surrogate["JO.DOE+7@MAIL.EXAMPLE.COM"].lower()
        == surrogate["jo.doe+7@mail.example.com"]
    )
    assert (
        surrogate["4111 1111 1111 1111"].replace(" ", "")
        == surrogate["4111111111111111"]
    )
    phones = (
        re.sub(r"\D", "", surrogate[original])[-10:]
        for original in SURROGATE_PATTERNS
        if "275" in original
    )
    assert len(set(phones)) == 1


def test_replaces_adjacent_pii_and_pii_at_end_of_long_text(replaced, surrogate):
    for name in ("row", "long"):
        originals_pattern = "|".join(map(re.escape, SURROGATE_PATTERNS))
        assert replaced[name] == re.sub(
            originals_pattern, lambda match: surrogate[match[0]], TEXTS[name]
        )


def test_non_pii_lookalikes_are_unchanged(replaced):
    assert replaced["harmless"] == TEXTS["harmless"]


def test_name_surrogates_preserve_gender_and_coreference(replaced):
    story_pattern = r"(\w+) (\w+) met Dr\. (\w+) F\. (\w+)\. Later, \1 wrote to \4 about Lopezville\."
    maria, lopez, john, neil = re.fullmatch(story_pattern, replaced["story"]).groups()
    sequel_pattern = rf"Mrs\. {lopez} and (\w+) (\w+) left\."
    peter, ruiz = re.fullmatch(sequel_pattern, replaced["sequel"]).groups()
    assert maria in set(GIVEN_NAMES["Latin", "female"]) - {"Maria"}
    assert {john, peter} <= set(GIVEN_NAMES["Latin", "male"])
    assert (
        len({john, "John", lopez, "Lopez", neil, ruiz}) == 6
        and john != peter != "Peter"
    )


def test_name_surrogates_preserve_script(replaced):
    pattern = r"(\w+) [А-Я][а-я]+ова и (\w+) [А-Я][а-я]+ов, (\w+) [Α-Ω]\w+η και (\w+) [Α-Ω]\w+ς"
    given_names = re.fullmatch(pattern, replaced["foreign"]).groups()
    name_lists = [
        names for (script, _), names in GIVEN_NAMES.items() if script != "Latin"
    ]
    assert all(
        name in names for name, names in zip(given_names, name_lists, strict=True)
    )
    word_pairs = zip(TEXTS["foreign"].split(), replaced["foreign"].split(), strict=True)
    assert [old for old, new in word_pairs if old == new] == ["и", "και"]


def test_surrogates_are_unique_and_avoid_real_values_in_small_value_space(spark):
    addresses = [
        ".".join(str(number)) for number in range(1111, 4000) if "0" not in str(number)
    ]
    surrogates = replace(spark, [*addresses, *addresses[:1] * 1000], max_attempts=3)
    assert len(set(surrogates)) == len(addresses) and not set(surrogates) & set(
        addresses
    )
    assert set(surrogates[len(addresses) :]) == {surrogates[0]}
    assert all(
        re.fullmatch(r"\d\.\d\.\d\.\d|\[ipv4-\w{20}\]", value) for value in surrogates
    )
    assert (
        0 < sum(value.startswith("[") for value in set(surrogates)) < len(addresses) / 5
    )


def test_surrogates_are_deterministic_per_key_and_checkpoints_contain_no_pii(
    spark, configure, tmp_path
):
    data_dir = write_corpus(
        tmp_path, {"documents": documents([(1, "Ask jo@mail.example.com")])}
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    results = []
    for key in ("one", "two", "one"):
        configure({SURROGATE_KEY_CONFIG: key})
        results.append(queries.surrogate_documents(spark, data_dir).first().text)
    assert results[0] == results[2] != results[1]
    checkpoint_data = [
        pq.read_table(path).to_pylist()
        for path in set(checkpoint_dir.iterdir()) - existing_paths
    ]
    assert checkpoint_data and "jo@mail" not in str(checkpoint_data)


def test_surrogate_documents_changes_only_pii(spark, corpus, capsys):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]*\w|\+1 \(\d+\) \d+-\d+|\d+\.\d+\.\d+\.\d+|\b\d{16}\b"
    )

    def mask_pii(row):
        masked = {"text": pii_pattern.sub("#", row.text or ""), "n_chars": 0}
        return tuple((row.asDict() | masked).values())

    def extract_pii(rows):
        candidates = {
            value.lower()
            for row in rows
            for value in pii_pattern.findall(row.text or "")
        }
        return {
            value for value in candidates if not value.isdigit() or passes_luhn(value)
        }

    docs_df = read_table(spark, corpus, "documents")
    result_df = queries.surrogate_documents(spark, corpus)
    input_rows = docs_df.collect()
    output_rows = result_df.collect()
    assert result_df.dtypes == docs_df.dtypes
    assert_same_rows(map(mask_pii, output_rows), map(mask_pii, input_rows))
    assert len(extract_pii(output_rows)) == len(
        extract_pii(input_rows)
    ) and not extract_pii(output_rows) & extract_pii(input_rows)
    assert all(row.n_chars == len(row.text) for row in output_rows if row.text)
    assert sum(row.text is None for row in output_rows) == sum(
        row.text is None for row in input_rows
    )
    result_df.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)
