"""Format-preserving pseudonyms for personal numbers, dates and addresses.

Values are recognised by pattern, validated, and replaced through a keyed
Feistel permutation of the values of their own format. A card number becomes
another valid card number, a date another date. Equal values get equal
pseudonyms in every document, so records stay linked, and different values never
meet in the same pseudonym. Everything runs as SQL expressions on the row itself:
no lookup table, no shuffle.

=================  ============================================================
Kind               What is kept; the rest is permuted
=================  ============================================================
payment card       length, separators, first digit, valid check digit
telephone          separators and country code; valid North American numbers stay valid
IBAN               country, letters, layout, valid check digits
social security    layout; parts stay in their valid ranges
IPv4 address       dotted form
date               century and layout, written with a four-digit year
e-mail             domain; in the local part, digits, letter case and punctuation
=================  ============================================================

Defined cases: numbers that fail their check and impossible dates stay as they
are; a null text stays null. Letters of an e-mail's local part outside the Latin
alphabet become keyed Latin letters, which cannot be reversed. Dates with slashes
are read month first, or day first where only that gives a date; pseudonyms of
these two readings may coincide. Repeated rows get equal results.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltcast.llm.common import let

ROUNDS = 8

_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}@(?:[A-Za-z0-9-]{1,63}\.)+[A-Za-z]{2,63}"
IP = rf"(?<![\d.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?\d)"
DATE = r"(?<![\d./-])(?:\d{4}-\d\d-\d\d|\d\d?\.\d\d?\.\d{4}|\d\d?/\d\d?/\d{4})(?![./-]?\d)"
IBAN = r"(?<![\p{L}\p{N}])[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])"
CARD = r"(?<![\p{L}\p{N}-])(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{1,7}|\d{4}[ -]\d{6}[ -]\d{5})(?![\p{L}\p{N}]|-\d)"
SSN = r"(?<![\p{L}\p{N}-])\d{3}-\d\d-\d{4}(?![\p{L}\p{N}]|-\d)"
# Country code or brackets mark a telephone number; without them, only valid area codes and exchanges tell it from others.
NANP = (r"(?<![\p{L}\p{N}+-])(?:\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?|(?:1[ .-]?)?\(\d{3}\) ?\d{3}[ .-]"
        r"|(?:1[ .-]?)?[2-9]\d\d[ .-][2-9]\d\d[ .-])\d{4}(?![\p{L}\p{N}]|-\d)")
PHONE = r"(?<![\p{L}\p{N}+])\+[2-9]\d{0,2}(?:[ .-]?\(?\d{2,5}\)?){2,5}(?![\p{L}\p{N}]|[.-]\d)"
KINDS = {"email": EMAIL, "ip": IP, "date": DATE, "iban": IBAN, "card": CARD, "ssn": SSN, "nanp": NANP, "phone": PHONE}
# All but e-mail addresses start with a digit, a capital letter or a sign, which the first look-ahead tests quickly.
# Back-references count from the start of the joined pattern; only the card pattern has a group.
NUMBER = rf"(?=[\d(+A-Z])(?:{'|'.join(pattern for kind, pattern in KINDS.items() if kind != 'email')})(?!@)"

LETTERS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789",
           "àáâãäåæçèéêëìíîïñòóôõöøùúûüýÿß", "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÑÒÓÔÕÖØÙÚÛÜÝ")


def _keyed(key: str, *parts: Column) -> Column:
    """A non-negative number below 2^60 that depends on the key and the parts."""
    text = F.concat_ws("|", F.lit(key), *[p.cast("string") for p in parts])
    return F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("long")


def permute(key: str, kind: str, left: Column, right: Column, m: Column | int, n: Column | int) -> Column:
    """Feistel permutation of the pairs (left < m, right < n); a struct with fields a and b."""
    as_long = lambda x: (F.lit(x) if isinstance(x, int) else x).cast("long")
    state = F.struct(as_long(left).alias("a"), as_long(right).alias("b"), as_long(m).alias("m"), as_long(n).alias("n"))
    turn = lambda s, r: F.struct(
        s["b"].alias("a"), F.pmod(s["a"] + F.pmod(_keyed(key, F.lit(kind), r, s["b"]), s["m"]), s["m"]).alias("b"),
        s["n"].alias("m"), s["m"].alias("n"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), state, turn)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _refill(template: Column, digits: Column) -> Column:
    """``template`` with its digits replaced in order by ``digits``."""
    gaps = F.split(template, r"\d", -1)
    return F.array_join(F.transform(gaps, lambda gap, i: F.concat(gap, F.substring(digits, i + 1, F.lit(1)))), "")


def _pad(number: Column, width: Column | int) -> Column:
    return F.lpad(number.cast("string"), width, "0")


def _permute_digits(key: str, kind: str, digits: Column) -> Column:
    """Permutes the digit strings of one length (2 to 36 digits)."""
    half = F.floor(F.char_length(digits) / 2).cast("int")
    rest = F.char_length(digits) - half
    power = lambda width: F.rpad(F.lit("1"), width + 1, "0").cast("long")
    mixed = permute(key, kind, F.substring(digits, F.lit(1), half).cast("long"),
                    F.substring(digits, half + 1, rest).cast("long"), power(half), power(rest))
    return let(mixed, lambda x: F.concat(_pad(x["a"], half), _pad(x["b"], rest)))


def luhn_sum(digits: Column) -> Column:
    """The weighted digit sum of a card number whose last digit is its check digit."""
    values = F.reverse(F.split(digits, "")).cast("array<int>")
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    return F.aggregate(F.transform(values, lambda d, i: F.when(i % 2 == 1, doubled(d)).otherwise(d)), F.lit(0),
                       lambda total, d: total + d)


def _card(key: str, value: Column) -> Column:
    def replaced(digits: Column) -> Column:
        middle = F.substring(digits, F.lit(2), F.char_length(digits) - 2)
        body = F.concat(F.substring(digits, 1, 1), _permute_digits(key, "card", middle))
        return let(body, lambda b: F.concat(b, F.pmod(-luhn_sum(F.concat(b, F.lit("0"))), F.lit(10)).cast("string")))

    return let(_digits(value), lambda d: F.when(luhn_sum(d) % 10 == 0, _refill(value, replaced(d))))


def _iban_remainder(iban: Column) -> Column:
    """Remainder by 97 with the first four characters moved to the end and letters read as 10 to 35."""
    moved = F.concat(F.substring(iban, F.lit(5), F.char_length(iban)), F.substring(iban, 1, 4))
    value = lambda c: F.conv(c, 36, 10).cast("int")
    return F.aggregate(F.split(moved, ""), F.lit(0),
                       lambda r, c: (r * F.when(value(c) > 9, 100).otherwise(10) + value(c)) % 97)


def _iban(key: str, value: Column) -> Column:
    def replaced(iban: Column) -> Column:
        account = F.substring(iban, F.lit(5), F.char_length(iban))
        numbers = _digits(account)
        fresh = F.when(F.char_length(numbers) > 1, _refill(account, _permute_digits(key, "iban", numbers))).otherwise(account)
        country = F.substring(iban, 1, 2)
        return let(fresh, lambda a: F.concat(_pad(98 - _iban_remainder(F.concat(country, F.lit("00"), a)), 2), _digits(a)))

    return let(F.replace(value, F.lit(" "), F.lit("")),
               lambda iban: F.when(_iban_remainder(iban) == 1, _refill(value, replaced(iban))))


def _ssn(key: str, value: Column) -> Column:
    def replaced(d: Column) -> Column:
        area, group, serial = (F.substring(d, a, n).cast("int") for a, n in ((1, 3), (4, 2), (6, 4)))
        valid = (area > 0) & (area != 666) & (area < 900) & (group > 0) & (serial > 0)
        place = (area - F.when(area > 666, 2).otherwise(1)) * 99 + group - 1  # areas run from 1 to 899 without 666
        mixed = permute(key, "ssn", place, serial - 1, 898 * 99, 9_999)

        def written(x: Column) -> Column:
            number = F.floor(x["a"] / 99) + 1
            return F.concat(_pad(number + F.when(number > 665, 1).otherwise(0), 3), _pad(x["a"] % 99 + 1, 2),
                            _pad(x["b"] + 1, 4))

        return F.when(valid, _refill(value, let(mixed, written)))

    return let(_digits(value), replaced)


def _nanp(key: str, value: Column) -> Column:
    """Area codes and exchanges run from 200 in valid numbers; the others are permuted among themselves."""

    def replaced(digits: Column) -> Column:
        prefix = F.substring(digits, F.lit(1), F.char_length(digits) - 10)
        area, exchange, line = (F.substring(digits, F.char_length(digits) - back, F.lit(n)).cast("int")
                                for back, n in ((9, 3), (6, 3), (3, 4)))
        valid = (area >= 200) & (exchange >= 200)
        # The others: 200 areas with 1,000 exchanges each, then 800 areas with 200 exchanges each.
        place = (F.when(valid, (area - 200) * 800 + exchange - 200).when(area < 200, area * 1000 + exchange)
                 .otherwise(200_000 + (area - 200) * 200 + exchange))
        mixed = permute(key, "nanp", place, line, F.when(valid, 800 * 800).otherwise(360_000), 10_000)

        def written(x: Column) -> Column:
            at = x["a"]
            front = (F.when(valid, (F.floor(at / 800) + 200) * 1000 + at % 800 + 200).when(at < 200_000, at)
                     .otherwise((F.floor((at - 200_000) / 200) + 200) * 1000 + at % 200))
            return F.concat(prefix, _pad(front, 6), _pad(x["b"], 4))

        return let(mixed, written)

    return let(_digits(value), lambda d: _refill(value, replaced(d)))


def _phone(key: str, value: Column) -> Column:
    """Other international numbers: the first three digits hold the country code and stay."""
    return let(_digits(value), lambda d: F.when(F.char_length(d).between(8, 15), _refill(value, F.concat(
        F.substring(d, 1, 3), _permute_digits(key, "phone", F.substring(d, F.lit(4), F.char_length(d)))))))


def _ip(key: str, value: Column) -> Column:
    def replaced(octets: Column) -> Column:
        mixed = permute(key, "ip", octets[0] * 256 + octets[1], octets[2] * 256 + octets[3], 65_536, 65_536)
        return let(mixed, lambda x: F.concat_ws(".", *[
            part.cast("long").cast("string") for half in ("a", "b") for part in (F.floor(x[half] / 256), x[half] % 256)]))

    return let(F.split(value, r"\.").cast("array<int>"), replaced)


def _date(key: str, value: Column) -> Column:
    """A day moves within its century, which has 92 * 397 days, or 75 * 487 if it starts with a leap year."""

    def moved(day: Column) -> Column:
        century = F.floor(F.year(day) / 100) * 100
        start = F.make_date(century.cast("int"), F.lit(1), F.lit(1))
        long = century % 400 == 0
        m, n = F.when(long, 75).otherwise(92), F.when(long, 487).otherwise(397)
        index = F.datediff(day, start)
        mixed = permute(key, "date", F.floor(index / n), index % n, m, n)
        return let(mixed, lambda x: F.date_add(start, (x["a"] * n + x["b"]).cast("int")))

    def read(form: str) -> Column:
        return F.try_to_timestamp(value, F.lit(form)).cast("date")

    def write(form: str, short: str | None = None) -> Column:
        padded = F.char_length(value) == len(form)
        kept = lambda day: F.when(padded, F.date_format(moved(day), form)).otherwise(F.date_format(moved(day), short or form))
        day = let(read(short or form), lambda d: F.when(d.isNotNull() & (F.year(d) > 99), kept(d)))
        return day

    return (F.when(value.contains("-"), write("yyyy-MM-dd"))
            .when(value.contains("."), write("dd.MM.yyyy", "d.M.yyyy"))
            .otherwise(F.coalesce(write("MM/dd/yyyy", "M/d/yyyy"), write("dd/MM/yyyy", "d/M/yyyy"))))


def _email(key: str, value: Column) -> Column:
    """Each half of the local part shifts the other half's characters within their own alphabets."""

    def shift(char: Column, by: Column) -> Column:
        def within(alphabet: str) -> Column:
            at = F.instr(F.lit(alphabet), char)
            return F.substring(F.lit(alphabet), F.pmod(at - 1 + by, F.lit(len(alphabet))).cast("int") + 1, F.lit(1))

        known = reduce(lambda case, a: case.when(F.contains(F.lit(a), char), within(a)), LETTERS[1:],
                       F.when(F.contains(F.lit(LETTERS[0]), char), within(LETTERS[0])))
        other = F.substring(F.lit(LETTERS[0]), F.pmod(_keyed(key, F.lit("letter"), char), F.lit(26)).cast("int") + 1, F.lit(1))
        return known.when(char.rlike(r"[\p{L}\p{N}]"), other).otherwise(char)

    def turn(s: Column, r: Column) -> Column:
        chars = F.filter(F.split(s["a"], ""), lambda c: c != "")
        shifted = F.transform(chars, lambda c, i: shift(c, F.pmod(_keyed(key, F.lit("email"), r, i, s["b"]), F.lit(1_000_003))))
        return F.struct(s["b"].alias("a"), F.array_join(shifted, "").alias("b"))

    local, domain = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    half = F.floor(F.char_length(local) / 2).cast("int")
    halves = F.struct(F.substring(local, F.lit(1), half).alias("a"),
                      F.substring(local, half + 1, F.char_length(local)).alias("b"))
    mixed = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), halves, turn)
    return let(mixed, lambda x: F.concat(x["a"], x["b"], F.lit("@"), domain))


_REPLACE = {"ip": _ip, "date": _date, "iban": _iban, "card": _card, "ssn": _ssn, "nanp": _nanp,
            "phone": _phone}


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one recognised number or date; null if it is not valid for its kind."""
    case = F
    for kind, replace in _REPLACE.items():
        case = case.when(value.rlike(f"^(?:{KINDS[kind]})$"), replace(key, value))
    return case


def _replace_all(text: Column, pattern: str, replace: Callable[[Column], Column]) -> Column:
    """Struct of ``text`` with every match of ``pattern`` replaced, unless by null, and how many were."""

    def filled(found: Column) -> Column:
        between = F.split(text, pattern, -1)
        return let(F.transform(found, replace), lambda fresh: F.struct(
            F.array_join(F.transform(between, lambda part, i: F.concat(
                part, F.coalesce(F.get(fresh, i), F.get(found, i), F.lit("")))), "").alias("text"),
            F.size(F.filter(fresh, lambda value: value.isNotNull())).alias("replaced")))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), filled)


def pseudonymize(text: Column, key: str) -> Column:
    """Struct of the text with pseudonyms (``text``) and the number of values replaced (``replaced``)."""
    untouched = lambda t: F.struct(t.alias("text"), F.lit(0).alias("replaced"))
    mails = F.when(text.contains("@"), _replace_all(text, EMAIL, lambda v: _email(key, v))).otherwise(untouched(text))

    def numbers(done: Column) -> Column:
        found = _replace_all(done["text"], NUMBER, lambda v: pseudonym(v, key))
        return F.when(done["text"].rlike(r"\d"), let(found, lambda x: F.struct(
            x["text"].alias("text"), (x["replaced"] + done["replaced"]).alias("replaced")))).otherwise(done)

    return let(mails, numbers)


def pseudonymize_documents(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with the personal values in ``text`` replaced by pseudonyms."""
    return docs.select(*[pseudonymize(docs[c], key)["text"].alias(c) if c == text else docs[c] for c in docs.columns])
