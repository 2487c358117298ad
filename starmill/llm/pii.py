"""Format-preserving PII pseudonymization using only native Spark expressions.

Each value that passes validation for its PII kind is mapped through a keyed permutation of that kind's
valid values, preserving punctuation. The mapping is one-to-one and consistent across documents, and
needs no lookup table or shuffle.

Anyone with the key can reverse the pseudonyms. The key appears as a literal in the query plan, so
redact it from plans and event logs with `spark.sql.redaction.string.regex`.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.llm.feistel import let, permute, permute_symbols, integer_divide

# A numeric match must not start or end inside a word, a decimal or a longer identifier.
_START_BOUNDARY = r"(?<![\p{L}\d_+])(?<!\d[.-])"
_END_BOUNDARY = r"(?![\p{L}\d_])(?![.-]\d)"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_NORTH_AMERICAN_PHONE = (
    r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[.-]\d{3}[.-])\d{4}"
)
_INTERNATIONAL_PHONE = r"\+[1-9](?:[ ()-]{0,2}\d){7,14}"
_YEAR = r"(?:19|20)\d\d"
_MONTHS = "January February March April May June July August September October November December".split()
_MONTH = f"(?:{'|'.join(_MONTHS)})"
_MIN_DATE = "1900-01-01"
# The factors of 73,049, the number of days from 1900 through 2099.
_DATE_DOMAIN_FACTORS = (4297, 17)
# Social security numbers have areas 001 to 899 (except 666), groups 01 to 99 and serials 0001 to 9999.
_AREAS = 898
_UNUSED_AREA = 666
_GROUPS = 99
_SERIALS = 9999
_SUBSCRIBER_DIGITS = 10
_MAILBOX_BLOCK_SIZE = 12


@dataclass(frozen=True)
class PiiKind:
    """A kind of PII: its regex and a keyed pseudonymization function that returns null for invalid values."""

    name: str
    pattern: str
    pseudonym: Callable[[Column, str], Column]


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Pseudonymize PII in `text` and add a `pii` column with a (kind, start, length) span for each pseudonym.

    Starts are zero-based code point offsets into the new text. Texts are scanned in full, regardless of length.
    Null text stays null, and null or empty text has no spans. Rows are processed independently, so duplicates
    remain identical. An existing `pii` column is replaced; all other columns are preserved.
    """
    pseudonymized = docs.select(
        F.struct("*").alias("row"), pseudonymize_text(F.col("text"), key).alias("new")
    )
    row = (
        F.col("row")
        .withField("text", F.col("new.text"))
        .withField("pii", F.col("new.pii"))
    )
    return pseudonymized.select(row.alias("row")).select("row.*")


def pseudonymize_text(text: Column, key: str) -> Column:
    """Return a struct of the pseudonymized `text` and its `pii` spans."""
    if not key:
        raise ValueError("Pseudonyms need a key.")
    empty_spans = F.array().cast("array<struct<kind:string,start:int,length:int>>")
    # Every PII kind contains a digit or "@", and prefiltering on those is far cheaper than the full pattern.
    rewritten = F.when(text.rlike("[0-9@]"), _replace_pii(text, key))
    return F.coalesce(rewritten, F.struct(text.alias("text"), empty_spans.alias("pii")))


def _replace_pii(text: Column, key: str) -> Column:
    """Return a struct of the pseudonymized text and its spans, or null if no PII pattern matches."""

    def replace_match(value: Column) -> Column:
        candidates = [
            F.when(
                value.rlike(f"^(?:{kind.pattern})$"),
                F.struct(
                    F.lit(kind.name).alias("kind"),
                    kind.pseudonym(value, key).alias("value"),
                ),
            )
            for kind in PII_KINDS
        ]
        unchanged = F.struct(
            F.lit(None).cast("string").alias("kind"), value.alias("value")
        )
        return let(
            F.coalesce(*candidates),
            lambda result: F.when(result["value"].isNotNull(), result).otherwise(
                unchanged
            ),
        )

    def rewrite_text(matches: Column) -> Column:
        parts = F.arrays_zip(
            F.split(text, _PII_PATTERN).alias("before"),
            F.transform(matches, replace_match).alias("new"),
        )
        return F.when(F.size(matches) > 0, let(parts, _build_text_and_spans))

    return let(F.regexp_extract_all(text, F.lit(_PII_PATTERN), 0), rewrite_text)


def _build_text_and_spans(parts: Column) -> Column:
    def build_spans(ends: Column) -> Column:
        def build_span(part: Column, end: Column) -> Column:
            length = F.length(part["new"]["value"])
            return F.struct(
                part["new"]["kind"].alias("kind"),
                (end - length).alias("start"),
                length.alias("length"),
            )

        return F.filter(
            F.zip_with(parts, ends, build_span), lambda span: span["kind"].isNotNull()
        )

    def build_result(segments: Column) -> Column:
        ends = _prefix_sums(F.transform(segments, lambda segment: F.length(segment)))
        return F.struct(
            F.array_join(segments, "").alias("text"), build_spans(ends).alias("pii")
        )

    return let(
        F.transform(
            parts, lambda part: F.concat_ws("", part["before"], part["new"]["value"])
        ),
        build_result,
    )


def _prefix_sums(numbers: Column) -> Column:
    """Compute inclusive prefix sums by stride doubling; appending one sum at a time would take quadratic time."""

    def scan_step(sums: Column, exponent: Column) -> Column:
        stride = F.pow(F.lit(2), exponent).cast("int")
        return F.transform(
            sums,
            lambda total, index: total
            + F.coalesce(F.get(sums, index - stride), F.lit(0)),
        )

    return let(
        numbers,
        lambda values: F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(values)))), values, scan_step
        ),
    )


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _replace_symbols(value: Column, symbols: Column, alphabet: str = "0-9") -> Column:
    """Replace the characters of `value` that are in `alphabet` with successive characters from `symbols`."""

    def substitute(replacements: Column) -> Column:
        def replace_char(char: Column, index: Column) -> Column:
            position = F.regexp_count(
                F.substring(value, 1, index + 1), F.lit(f"[{alphabet}]")
            )
            return F.when(
                char.rlike(f"[{alphabet}]"), F.substring(replacements, position, 1)
            ).otherwise(char)

        return F.array_join(F.transform(F.split(value, ""), replace_char), "")

    return let(symbols, substitute)


def _luhn_check_digit(payload: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    total = F.aggregate(
        F.transform(F.split(F.reverse(payload), ""), weight_digit),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.pmod(-total, F.lit(10)).cast("string")


def _pseudonymize_card(value: Column, key: str) -> Column:
    """Permute a card number, preserving the first digit (the card network) and recomputing the Luhn check digit."""

    def permute_digits(digits: Column) -> Column:
        account = permute_symbols(
            F.substring(digits, 2, F.length(digits) - 2), 10, key, "card"
        )
        number = let(
            F.concat(F.substring(digits, 1, 1), account),
            lambda payload: F.concat(payload, _luhn_check_digit(payload)),
        )
        is_valid = _luhn_check_digit(
            F.substring(digits, 1, F.length(digits) - 1)
        ) == F.substring(digits, -1, 1)
        return F.when(is_valid, _replace_symbols(value, number))

    return let(_extract_digits(value), permute_digits)


def _iban_check_digits(country: Column, account: Column) -> Column:
    def update_remainder(acc: Column, symbol: Column) -> Column:
        return F.concat(acc.cast("string"), F.conv(symbol, 36, 10)).cast("int") % 97

    remainder = F.aggregate(
        F.split(F.concat(account, country, F.lit("00")), ""), F.lit(0), update_remainder
    )
    return F.lpad((98 - remainder).cast("string"), 2, "0")


def _pseudonymize_iban(value: Column, key: str) -> Column:
    """Permute the last 18 digits and recompute the check digits, preserving the country code and any letters."""
    country = F.substring(value, 1, 2)
    account = F.substr(value, F.lit(5))
    new_account = _permute_last_digits(account, F.lit(18), key, "iban")

    def compute_check_digits(bban: Column) -> Column:
        return _iban_check_digits(country, F.replace(bban, F.lit(" ")))

    is_valid = (
        compute_check_digits(account) == F.substring(value, 3, 2)
    ) & account.rlike(r"\d")
    return F.when(
        is_valid,
        let(
            new_account,
            lambda bban: F.concat(country, compute_check_digits(bban), bban),
        ),
    )


def _permute_last_digits(
    value: Column, max_digits: Column, key: str, tweak: str
) -> Column:
    def permute_suffix(digits: Column) -> Column:
        prefix = F.left(digits, F.length(digits) - max_digits)
        return _replace_symbols(
            value,
            F.concat(
                prefix, permute_symbols(F.right(digits, max_digits), 10, key, tweak)
            ),
        )

    return let(_extract_digits(value), permute_suffix)


def _pseudonymize_phone(value: Column, key: str) -> Column:
    """Permute the last ten digits, always preserving the first digit of a country code."""
    num_permutable = F.length(_extract_digits(value)) - value.startswith("+").cast(
        "int"
    )
    return _permute_last_digits(
        value, F.least(num_permutable, F.lit(_SUBSCRIBER_DIGITS)), key, "phone"
    )


def _pseudonymize_ssn(value: Column, key: str) -> Column:
    area, group, serial = (F.split(value, "-")[index].cast("int") for index in range(3))
    area_index = area - 1 - (area > _UNUSED_AREA).cast("int")
    ssn_index = (area_index * _GROUPS + group - 1) * _SERIALS + serial - 1

    def format_ssn(new_index: Column) -> Column:
        new_area = integer_divide(new_index, _GROUPS * _SERIALS) + 1
        new_area += (new_area >= _UNUSED_AREA).cast("int")
        return F.format_string(
            "%03d-%02d-%04d",
            new_area,
            integer_divide(new_index, _SERIALS) % _GROUPS + 1,
            new_index % _SERIALS + 1,
        )

    is_valid = (
        area.between(1, _AREAS + 1)
        & (area != _UNUSED_AREA)
        & (group > 0)
        & (serial > 0)
    )
    return F.when(
        is_valid,
        let(permute(ssn_index, _AREAS * _GROUPS, _SERIALS, key, "ssn"), format_ssn),
    )


def _pseudonymize_ip_address(value: Column, key: str) -> Column:
    octets = F.split(value, r"\.").cast("array<bigint>")
    address = F.aggregate(
        octets, F.lit(0).cast("bigint"), lambda acc, octet: acc * 256 + octet
    )
    return let(
        permute(address, 1 << 16, 1 << 16, key, "ip"),
        lambda new_address: F.concat_ws(
            ".", *(F.shiftright(new_address, bits) % 256 for bits in (24, 16, 8, 0))
        ),
    )


def _pseudonymize_date(formats: tuple[str, ...], value: Column, key: str) -> Column:
    """Permute a date, using the first format that parses it. A date maps to the same new date in every format."""

    def permute_date(parsed_dates: Column) -> Column:
        min_date = F.lit(_MIN_DATE).cast("date")
        date = F.get(F.array_compact(parsed_dates), 0)
        permuted_date = F.date_add(
            min_date,
            permute(
                F.date_diff(date, min_date), *_DATE_DOMAIN_FACTORS, key, "date"
            ).cast("int"),
        )

        def format_date(new_date: Column) -> Column:
            formatted = [F.date_format(new_date, fmt) for fmt in formats]
            return F.coalesce(
                *(
                    F.when(parsed_dates[index].isNotNull(), text)
                    for index, text in enumerate(formatted)
                )
            )

        return F.when(date.isNotNull(), let(permuted_date, format_date))

    return let(F.array(*(F.try_to_date(value, fmt) for fmt in formats)), permute_date)


def _pseudonymize_email(value: Column, key: str) -> Column:
    """Permute the mailbox's ASCII alphanumerics in blocks, each tweaked by the preceding ones. Preserve the domain."""
    mailbox = F.lower(F.substring_index(value, "@", 1))
    domain = F.substring_index(value, "@", -1)

    def permute_mailbox(symbols: Column) -> Column:
        def permute_block(start: Column) -> Column:
            tweak = F.concat_ws("@", F.left(symbols, start - 1), F.lower(domain))
            return permute_symbols(
                F.substring(symbols, start, _MAILBOX_BLOCK_SIZE), 36, key, tweak
            )

        blocks = F.transform(
            F.sequence(F.lit(1), F.length(symbols), F.lit(_MAILBOX_BLOCK_SIZE)),
            permute_block,
        )
        new_mailbox = _replace_symbols(
            mailbox, F.lower(F.array_join(blocks, "")), "a-z0-9"
        )
        return F.when(symbols != "", F.concat(new_mailbox, F.lit("@"), domain))

    return let(F.regexp_replace(mailbox, "[^a-z0-9]", ""), permute_mailbox)


def _make_date_kind(pattern: str, *formats: str) -> PiiKind:
    return PiiKind("date", pattern, partial(_pseudonymize_date, formats))


_EMAIL = PiiKind(
    "email",
    r"[\p{L}\d][\p{L}\d._%+-]{0,63}+@(?:[\p{L}\d-]{1,63}+\.){1,8}\p{L}{2,24}",
    _pseudonymize_email,
)
_ISO_DATE = _make_date_kind(rf"{_YEAR}-\d\d-\d\d", "yyyy-MM-dd")
_NUMERIC_KINDS = (
    PiiKind(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?)",
        _pseudonymize_iban,
    ),
    PiiKind(
        "card",
        r"[2-6]\d{3}(?:\d{9,15}|(?: \d{4}){3}|(?:-\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        _pseudonymize_card,
    ),
    PiiKind("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    PiiKind("ip", rf"{_OCTET}(?:\.{_OCTET}){{3}}", _pseudonymize_ip_address),
    PiiKind(
        "phone", f"{_NORTH_AMERICAN_PHONE}|{_INTERNATIONAL_PHONE}", _pseudonymize_phone
    ),
    _ISO_DATE,
    _make_date_kind(rf"\d\d?\.\d\d?\.{_YEAR}", "dd.MM.yyyy", "d.M.yyyy"),
    _make_date_kind(
        rf"\d\d?/\d\d?/{_YEAR}", "dd/MM/yyyy", "MM/dd/yyyy", "d/M/yyyy", "M/d/yyyy"
    ),
    _make_date_kind(rf"\d\d? {_MONTH} {_YEAR}", "d MMMM yyyy"),
    _make_date_kind(rf"{_MONTH} \d\d?, {_YEAR}", "MMMM d, yyyy"),
)
PII_KINDS = (_EMAIL, *_NUMERIC_KINDS)
_NUMERIC_PII_PATTERN = "|".join(kind.pattern for kind in _NUMERIC_KINDS)
_PII_PATTERN = (
    rf"(?<![\p{{L}}\d]){_EMAIL.pattern}"
    rf"|(?=[A-Z\d(+]){_START_BOUNDARY}(?:(?:{_NUMERIC_PII_PATTERN}){_END_BOUNDARY}|{_ISO_DATE.pattern}(?=T\d))"
)
