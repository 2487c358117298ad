"""All numbers, addresses and keys in these tests are synthetic or taken from published examples."""

import ipaddress
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from starmill.llm.feistel import permute
from starmill.llm.pii import pseudonymize
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df
from tests.support import get_final_plan, collect_sorted

KEY = "a key for tests"
PII_SAMPLES = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "DE89370400440532013000": "iban",
    "078-05-1120": "ssn",
    "192.0.2.17": "ip",
    "+1 (202) 555-0143": "phone",
    "202-555-0143": "phone",
    "+44 20 7946 0958": "phone",
    "1984-03-07": "date",
    "07.03.1984": "date",
    "07/03/1984": "date",
    "7 March 1984": "date",
    "March 7, 1984": "date",
    "jo.81@mail7.example.com": "email",
    "a.very-long.mailbox+with.many.parts@example.org": "email",
}
NON_PII_TEXTS = [
    "4111111111111112 fails its check digit, as does DE88370400440532013000.",
    "666-12-3456, 2023-02-30, 999.1.1.1 and 1.2.3.4.5 are nothing.",
    "Version 4.0 of 2019 sold 1234567 times at 3.14159265358979 @ noon, code x4111111111111111.",
]


def passes_luhn(number):
    digits = [int(digit) for digit in re.findall(r"\d", number)][::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


@pytest.fixture(scope="module")
def rewritten(spark):
    """Map each input text to its pseudonymized text and the (kind, pseudonym) of each PII span."""
    texts = [
        *PII_SAMPLES,
        "É: " + ", then ".join(PII_SAMPLES) + ".",
        " ".join(PII_SAMPLES),
        *NON_PII_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    texts += ["word " * 100_000 + "192.0.2.17 " * 3000, "at 1984-03-07T10:00"]
    rows = pseudonymize(
        create_documents_df(spark, list(enumerate(texts))), KEY
    ).collect()
    return {
        texts[row.doc_id]: (
            row.text,
            [
                (kind, row.text[start : start + length])
                for kind, start, length in row.pii
            ],
        )
        for row in rows
    }


def test_feistel_network_yields_distinct_permutation_per_key_and_tweak(spark):
    permuted_cols = [
        permute(F.col("id"), 37, 11, key, tweak)
        for key, tweak in (("a", "x"), ("b", "x"), ("a", "y"))
    ]
    permutations = list(zip(*spark.range(37 * 11).select(*permuted_cols).collect()))
    assert all(
        sorted(permutation) == list(range(37 * 11)) for permutation in permutations
    )
    assert len(set(permutations)) == 3


def test_single_factor_domain_is_cyclically_shifted(spark):
    shifts = spark.range(10).select(
        F.pmod(permute(F.col("id"), 10, 1, KEY, "x") - F.col("id"), F.lit(10))
    )
    assert len(set(collect_sorted(shifts))) == 1


def test_pseudonyms_preserve_format(rewritten):
    for value, kind in PII_SAMPLES.items():
        pseudonym, spans = rewritten[value]
        assert pseudonym != value and spans == [(kind, pseudonym)]
        if kind != "ip" and "March" not in value:
            assert re.sub(r"[a-z\d]", "x", pseudonym) == re.sub(r"[a-z\d]", "x", value)


def test_pseudonyms_pass_validation(rewritten):
    pseudonyms = {value: rewritten[value][0] for value in PII_SAMPLES}
    assert all(
        passes_luhn(pseudonyms[value])
        for value, kind in PII_SAMPLES.items()
        if kind == "card"
    )
    for iban in (
        pseudonyms[value].replace(" ", "")
        for value, kind in PII_SAMPLES.items()
        if kind == "iban"
    ):
        assert (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )
    assert re.fullmatch(
        r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", pseudonyms["078-05-1120"]
    )
    assert ipaddress.ip_address(pseudonyms["192.0.2.17"])
    assert pseudonyms["+44 20 7946 0958"].startswith("+44 ") and pseudonyms[
        "jo.81@mail7.example.com"
    ].endswith("@mail7.example.com")


def test_pseudonyms_are_consistent_across_documents_and_formats(rewritten):
    pseudonyms = {value: rewritten[value][0] for value in PII_SAMPLES}
    spans = [(kind, pseudonyms[value]) for value, kind in PII_SAMPLES.items()]
    assert rewritten["É: " + ", then ".join(PII_SAMPLES) + "."] == (
        "É: " + ", then ".join(pseudonyms.values()) + ".",
        spans,
    )
    assert rewritten[" ".join(PII_SAMPLES)] == (" ".join(pseudonyms.values()), spans)
    assert (
        pseudonyms["4111 1111 1111 1111"].replace(" ", "")
        == pseudonyms["4111111111111111"]
    )
    assert re.sub(r"\D", "", pseudonyms["+1 (202) 555-0143"]) == "1" + pseudonyms[
        "202-555-0143"
    ].replace("-", "")
    date_formats = {
        "1984-03-07": "%Y-%m-%d",
        "07.03.1984": "%d.%m.%Y",
        "07/03/1984": "%d/%m/%Y",
        "March 7, 1984": "%B %d, %Y",
    }
    assert (
        len(
            {
                datetime.strptime(pseudonyms[value], date_format)
                for value, date_format in date_formats.items()
            }
        )
        == 1
    )
    assert rewritten["at 1984-03-07T10:00"][0] == f"at {pseudonyms['1984-03-07']}T10:00"


def test_invalid_values_and_edge_case_texts_are_unchanged(rewritten):
    for text in (*NON_PII_TEXTS, *EDGE_CASE_TEXTS):
        assert rewritten[text] == (text, [])


def test_detects_pii_at_end_of_long_text(rewritten):
    assert (
        rewritten["word " * 100_000 + "192.0.2.17 " * 3000][1]
        == rewritten["192.0.2.17"][1] * 3000
    )


def test_preserves_rows_and_columns_without_python_udf_or_shuffle(spark):
    docs = create_documents_df(
        spark, [(1, "192.0.2.17"), (1, "192.0.2.17"), (None, None)]
    )
    pseudonymized_df = pseudonymize(docs, KEY)
    assert pseudonymized_df.columns == docs.columns
    assert collect_sorted(pseudonymized_df, "doc_id", "size(pii)", "row") == [
        (None, 0, "extra"),
        (1, 1, "extra"),
        (1, 1, "extra"),
    ]
    assert not re.search("Python|Exchange", get_final_plan(pseudonymized_df))
    assert pseudonymize(create_documents_df(spark, []), KEY).count() == 0
